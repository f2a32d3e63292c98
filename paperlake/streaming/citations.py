"""Citation counts kept up to date from the stream of harvested records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.functions.columns import utc_instant

RECORD = "openalex_id string, cited_by_count int, _ingested_at string"
SEEN = "openalex_id string, first struct<time: timestamp, less: bigint>, last struct<time: timestamp, count: bigint>"


def _extremes(rows: DataFrame) -> DataFrame:
    """The first and the last count of each work; of counts at one time, the largest."""
    return rows.groupBy("openalex_id").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def citation_gains(spark: SparkSession, records: str, table: str, checkpoint: str, file_glob: str = "*.parquet", files_per_trigger: int | None = None) -> DataFrame:
    """Each work's first and latest citation count, and the gain between them, from all records streamed so far.

    Every trigger adds the works that it saw to the stored ``table``, in a folder of its own that a
    repeated trigger replaces. The counts of several triggers are joined when the table is read, so
    records may come late, repeatedly and in any order. Records without an id or a time are ignored.
    """
    reader = spark.readStream.schema(RECORD).option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    time, count = utc_instant("_ingested_at"), F.col("cited_by_count").cast("long")
    seen = reader.parquet(records).where(F.col("openalex_id").isNotNull() & time.isNotNull()).select(
        "openalex_id", F.struct(time.alias("time"), (-count).alias("less")).alias("first"), F.struct(time.alias("time"), count.alias("count")).alias("last"),
    )
    query = (
        seen.writeStream.foreachBatch(lambda rows, epoch: _extremes(rows).write.mode("overwrite").parquet(f"{table}/epoch={epoch}"))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    first, last = -F.col("first.less"), F.col("last.count")
    return _extremes(spark.read.schema(SEEN).parquet(table)).select(
        "openalex_id", F.col("first.time").alias("first_seen"), F.col("last.time").alias("last_seen"),
        first.alias("first_count"), last.alias("latest_count"), (last - first).alias("gain"),
    )
