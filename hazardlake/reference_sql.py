"""DuckDB reference statements that restate what some jobs return, used to test the Spark plans.

Each ``<job>.sql`` file sits in the package folder of the code it checks and runs over views named
after the landed tables. Jobs whose results depend on order of arrival, iteration or free text
without a closed form have no statement.
"""

from __future__ import annotations

import pathlib

_ROOT = pathlib.Path(__file__).resolve().parent


def all_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text, for every statement in the package."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
