"""Parquet tables that are updated in place of a few buckets, not as a whole.

Rows are dealt to buckets by a hash of their key. An update writes new versions of the buckets in which
rows really change, and then a list of these buckets; a bucket's current version is the last one listed.
Files of other buckets stay as they are, nothing is deleted, and an update that was stopped half-way is
not listed and so never seen.

Layout: ``{path}/data/version=N/bucket=K/part-*.parquet`` and ``{path}/changes/version=N``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.session import stored
from paperlake.sources.raw_zone import committed_folders, path_exists

BUCKETS = 64


def _versions(spark: SparkSession, path: str) -> dict[int, int]:
    """The current version of each bucket that was ever written."""
    listed = committed_folders(spark, f"{path}/changes", "version")
    if not listed:
        return {}
    rows = spark.read.option("basePath", f"{path}/changes").schema("bucket int, version int").parquet(*listed)
    return {r["bucket"]: r["version"] for r in rows.groupBy("bucket").agg(F.max("version").alias("version")).collect()}


def _folders(spark: SparkSession, path: str, versions: dict[int, int]) -> list[str]:
    """Folders of the buckets that have rows."""
    folders = (f"{path}/data/version={version}/bucket={bucket}" for bucket, version in sorted(versions.items()))
    return [folder for folder in folders if path_exists(spark, folder)]


def exists(spark: SparkSession, path: str) -> bool:
    return bool(committed_folders(spark, f"{path}/changes", "version"))


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of the table."""
    if not exists(spark, path):
        raise FileNotFoundError(f"no table at {path}")
    folders = _folders(spark, path, _versions(spark, path))
    schema = spark.read.parquet(f"{path}/schema").schema
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def update_bucketed(
    rows: DataFrame, path: str, key: str | Sequence[str], removed: DataFrame | None = None, buckets: int = BUCKETS
) -> list[int]:
    """Replace the rows whose key is among ``removed`` or ``rows`` by ``rows``; returns the buckets that were written.

    The table is made if it isn't there; ``buckets`` then holds for good and must be the same in later
    updates. ``key`` names the columns that deal rows to buckets. Keys must not be null; several rows may
    share one. A key whose rows stay the same changes nothing, so repeating an update writes no files.
    """
    spark, keys = rows.sparkSession, [key] if isinstance(key, str) else list(key)
    columns = rows.columns
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int").alias("bucket")
    if not exists(spark, path):
        rows.limit(0).write.mode("overwrite").parquet(f"{path}/schema")
        _write(rows.withColumn("bucket", bucket), path, 0, list(range(buckets)))
        return list(range(buckets))

    versions, current = _versions(spark, path), read_bucketed(spark, path).select(columns)
    incoming = stored(rows)
    # Rows are compared as text, since hashes of values pass over nulls.
    digest = F.xxhash64(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})).cast("decimal(38,0)")
    content = lambda frame, name: frame.groupBy(*keys).agg(F.struct(F.count(F.lit(1)), F.sum(digest)).alias(name))
    touched = content(incoming, "new")
    if removed is not None:
        touched = touched.join(removed.select(*keys).distinct(), keys, "full")
    held = content(current.join(touched.select(*keys), keys, "left_semi"), "held")
    changed = stored(touched.join(held, keys, "left").where(~F.col("new").eqNullSafe(F.col("held"))).select(*keys, bucket))
    due = sorted(r["bucket"] for r in changed.select("bucket").distinct().collect())
    if due:
        folders = _folders(spark, path, {b: v for b, v in versions.items() if b in set(due)})
        kept = spark.read.schema(current.schema).parquet(*folders) if folders else current.limit(0)
        ids = changed.select(*keys)
        whole = kept.join(ids, keys, "left_anti").select(columns).unionByName(incoming.join(ids, keys, "left_semi").select(columns))
        _write(whole.withColumn("bucket", bucket), path, max(versions.values()) + 1, due)
    return due


def _write(rows: DataFrame, path: str, version: int, buckets: list[int]) -> None:
    """Write whole buckets, then the list of them that makes them current."""
    rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/data/version={version}")
    listed = rows.sparkSession.createDataFrame([(b,) for b in buckets], "bucket int")
    listed.coalesce(1).write.mode("overwrite").parquet(f"{path}/changes/version={version}")
