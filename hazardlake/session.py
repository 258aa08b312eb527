"""Session construction and the shared work folder used for checkpoints and written tables."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "hazardlake",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, skew-join splitting.

    On a cluster leave ``master`` unset and let the launcher decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none (a laptop or a test), one is set under the session's warehouse
    folder so that iterative jobs can still cut lineage with reliable checkpoints.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root and not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = warehouse.rstrip("/") + "/_hazardlake_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of an intermediate result (iterative jobs call this every round)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_round(df: DataFrame) -> DataFrame:
    """One round's result of an iterative job, written as Parquet and read back.

    A checkpoint keeps the planner's size estimate. Joins multiply estimates, so over many rounds the mere number
    would fill the driver's memory; stored files are estimated by their true size.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, "round")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@cache
def _package_archive() -> str:
    """This package as a zip file, made once per process."""
    folder = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="hazardlake-"), "hazardlake")
    return shutil.make_archive(target, "zip", os.path.dirname(folder), os.path.basename(folder))


def ship_package(spark: SparkSession) -> None:
    """Sends this package to the executors, so that Python code in tasks can import it."""
    if os.path.basename(_package_archive()) not in [os.path.basename(f) for f in spark.sparkContext.listFiles]:
        spark.sparkContext.addPyFile(_package_archive())
