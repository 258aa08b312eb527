"""Run one named job over a folder of landed tables and write its result as Parquet.

    spark-submit --py-files hazardlake.zip -m hazardlake <job> <data_dir> <output_dir> [name=value ...]
    python -m hazardlake monthly_by_group /data/landed /data/out/monthly start_date=2024-01-01 end_date=2024-12-31

Parameters are passed to the job as keyword arguments (text; numbers where the job expects them).
"""

from __future__ import annotations

import inspect
import sys

from hazardlake.plans import jobs, updates
from hazardlake.session import build_session


def _convert(value: str, default):
    if isinstance(default, bool):
        return value.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(value)
    if isinstance(default, float):
        return float(value)
    return value


def main(argv: list[str]) -> int:
    if len(argv) < 3:
        print(__doc__)
        return 2
    name, data_dir, out_dir, *params = argv
    job = getattr(jobs, name, getattr(updates, name, None))
    if job is None or name.startswith("_") or not callable(job):
        print(f"unknown job: {name}")
        return 2
    signature = inspect.signature(job)
    kwargs = {}
    for item in params:
        key, _, value = item.partition("=")
        if key not in signature.parameters:
            print(f"{name} takes no parameter {key}")
            return 2
        kwargs[key] = _convert(value, signature.parameters[key].default)
    spark = build_session()
    job(spark, data_dir, **kwargs).write.mode("errorifexists").parquet(out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
