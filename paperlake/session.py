"""Session-level helpers: where a job may write shared intermediate data."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_STORED: list[str] = []


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Iterative jobs cut lineage with ``DataFrame.checkpoint()`` into this folder and
    jobs that need to materialise a table write it below it.  The folder must be
    set on the session (or with ``SparkContext.setCheckpointDir``); a missing
    setting is an error rather than a silent fallback to a machine-local folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative and writing jobs need a shared folder"
        )
    return found.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/paperlake-{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and continue from the written table.

    Unlike a checkpoint of rows, later plans read only the columns they need.  Jobs that own
    their session can remove the tables with ``remove_stored`` once their results are written.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.option("compression", "zstd").parquet(path)
    _STORED.append(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_stored(spark: SparkSession) -> None:
    """Delete the tables that ``stored`` wrote in this run; frames built on them can't be read afterwards."""
    jvm = spark.sparkContext._jvm
    while _STORED:
        path = jvm.org.apache.hadoop.fs.Path(_STORED.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, keeping its partitioning.

    For the rounds of iterative jobs, whose joins rely on that partitioning; ``stored`` suits all
    else.  The frame is persisted while the checkpoint is written so it is not computed twice.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
