"""Structured Streaming jobs over harvested API pages.

Both jobs read the page table as a file stream with a checkpoint, so a stopped
job resumes where it left off and every trigger only sees pages not processed
before.  Sinks are written per micro-batch (``foreachBatch``) into folders
keyed by the batch id and overwritten on replay, which makes each trigger's
output idempotent: a trigger re-run after a failure replaces, never doubles,
its own output.  Which folder of the raw zone holds which batch is recorded in
a manifest that is written after the folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paperlake.schemas import HARVEST_PAGE
from paperlake.sources import payloads
from paperlake.session import stored
from paperlake.sources.raw_zone import committed_folders, move_folder, partition_name, path_exists, read_source, write_source

PARSERS = {
    "arxiv": (payloads.parse_arxiv_feed, "arxiv_id"),
    "pubmed": (payloads.parse_pubmed_articles, "pmid"),
    "openalex": (payloads.parse_openalex_results, "openalex_id"),
}


def utc(instant: str) -> Column:
    """The wall-clock time in UTC, whatever the session's time zone."""
    return F.to_utc_timestamp(instant, F.current_timezone())


def page_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_per_trigger: int | None = None):
    """The harvested pages under ``folder`` as a streaming DataFrame (fixed schema)."""
    reader = spark.readStream.schema(HARVEST_PAGE).option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _accept(pages: DataFrame, epoch_id: int, state_root: str) -> None:
    """Part a trigger's pages into good ones and quarantined ones; a repeated trigger replaces its own files."""
    pages = pages.persist()
    rejected = payloads.rejected_pages(pages)
    rejected.write.mode("overwrite").parquet(f"{state_root}/quarantine/epoch={epoch_id}")
    good = pages.join(rejected.select("page_id"), "page_id", "left_anti")
    good.write.mode("overwrite").option("compression", "zstd").parquet(f"{state_root}/accepted/epoch={epoch_id}")
    pages.unpersist()


MANIFEST = "source string, batch_id string, page_id bigint, fetched_at timestamp, ingest_date date, epoch int"


def read_manifest(spark: SparkSession, state_root: str) -> DataFrame:
    """Where each batch lies: one row per (source, batch) with its landing page and the date of its folder.

    Each landing run adds one version. Versions whose write didn't finish don't count.
    """
    versions = committed_folders(spark, f"{state_root}/manifest", "version")
    if not versions:
        return spark.createDataFrame([], MANIFEST + ", version int")
    rows = spark.read.schema(MANIFEST + ", version int").option("basePath", f"{state_root}/manifest").parquet(*versions)
    row = F.max_by(F.struct(*(c for c in rows.columns if c not in ("source", "batch_id"))), "version").alias("row")
    return rows.groupBy("source", "batch_id").agg(row).select("source", "batch_id", "row.*")


def publish(spark: SparkSession, raw_root: str, state_root: str) -> None:
    """Write accepted pages that the raw zone lacks, and record in the manifest where each batch now lies.

    A batch lands from its earliest page, then the one with the smallest id. If such a page arrives after
    another has landed, the folder of that one moves to ``_superseded`` below the zone, where readers
    don't look, and the earlier page takes its place. The manifest is written last, so a run that was
    stopped anywhere is made up for by the next one, which finds the same pages due.
    """
    manifest = stored(read_manifest(spark, state_root))
    done = manifest.agg(F.max("epoch").alias("epoch"), F.max("version").alias("version")).first()
    pages = spark.read.schema(T.StructType([*HARVEST_PAGE.fields, T.StructField("epoch", T.IntegerType())])).parquet(f"{state_root}/accepted")
    pages = pages.where(F.col("epoch") > (-1 if done["epoch"] is None else done["epoch"]))
    latest = pages.agg(F.max("epoch").alias("epoch")).first()["epoch"]
    first = pages.groupBy("source", "batch_id").agg(F.min(F.struct("fetched_at", "page_id")).alias("page"))
    held = manifest.select("source", "batch_id", F.struct("fetched_at", "page_id").alias("held"), F.col("ingest_date").alias("held_date"))
    due = stored(
        first.join(held, ["source", "batch_id"], "left").where("held is null or page < held")
        .select("source", "batch_id", "page.*", F.to_date(utc("page.fetched_at")).alias("ingest_date"), F.lit(latest).cast("int").alias("epoch"), "held_date")
    )
    for row in due.where("held_date is not null").toLocalIterator():
        place = f"{row['source']}/ingest_date={row['held_date']}/batch={partition_name(row['batch_id'])}"
        move_folder(spark, f"{raw_root}/{place}", f"{raw_root}/_superseded/{place}/{uuid.uuid4().hex}")
    landing = pages.join(due.select("page_id", "ingest_date"), "page_id")
    for source, (parse, _) in PARSERS.items():
        own = landing.where(F.col("source") == source)
        stamp = own.select(
            "page_id", F.date_format(utc("fetched_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("_ingested_at"),
            F.col("source").alias("_source"), F.col("batch_id").alias("_batch_id"), "ingest_date",
        )
        write_source(parse(own).join(stamp, "page_id").drop("page_id"), raw_root, source)
    version = 0 if done["version"] is None else done["version"] + 1
    due.drop("held_date").write.mode("overwrite").parquet(f"{state_root}/manifest/version={version}")


def landed_records(spark: SparkSession, raw_root: str, state_root: str) -> DataFrame:
    """One row per landed record: source, batch, landing page, native id, ingest date."""
    pages = read_manifest(spark, state_root).select("source", "batch_id", "page_id", "ingest_date")
    parts = []
    for source, (_, id_col) in PARSERS.items():
        recs = read_source(spark, raw_root, source).select(
            F.lit(source).alias("source"), F.col("batch").alias("batch_id"), F.col(id_col).alias("native_id"), "ingest_date",
        )
        parts.append(recs)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("native_id").isNotNull()).join(pages, ["source", "batch_id", "ingest_date"]).select(
        "source", "batch_id", "page_id", "native_id", "ingest_date"
    )


def harvest_incremental_landing(
    spark: SparkSession,
    pages_folder: str,
    raw_root: str,
    state_root: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Land every harvested page once into the raw zone, resuming from ``checkpoint``.

    The stream accepts or quarantines pages; failed and malformed ones never land. When it has caught up,
    the accepted pages are published (see ``publish``). The zone so holds each (source, batch) once,
    however the pages were split into triggers and runs, and wherever a run was stopped.
    """
    stream = page_stream(spark, pages_folder, file_glob, files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda df, epoch: _accept(df, epoch, state_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, f"{state_root}/accepted"):
        return spark.createDataFrame([], "source string, batch_id string, page_id bigint, native_id string, ingest_date date")
    publish(spark, raw_root, state_root)
    return landed_records(spark, raw_root, state_root)


MONITOR = (
    "source string, window_start timestamp, window_end timestamp, pages bigint, failed bigint, bytes bigint, retried bigint"
)


def page_volume(pages: DataFrame, first_fetches: DataFrame) -> DataFrame:
    """Pages, failures, payload bytes and retried pages per source and hour of fetching.

    A page is a retry if ``first_fetches`` has an earlier fetch of its (source, batch).
    """
    return (
        pages.join(first_fetches, ["source", "batch_id"], "left")
        .groupBy("source", F.window("fetched_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.count_if(F.col("http_status") != 200).alias("failed"),
            F.sum(F.octet_length("payload")).alias("bytes"),
            F.count_if(F.col("fetched_at") > F.col("first_fetch")).alias("retried"),
        )
        .select(
            "source", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            F.col("pages").cast("bigint"), F.col("failed").cast("bigint"),
            F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"), F.col("retried").cast("bigint"),
        )
    )


def harvest_stream_monitor(
    spark: SparkSession,
    pages_folder: str,
    out: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    files_per_trigger: int | None = None,
    lateness: str = "7 days",
) -> DataFrame:
    """Page volume per source and hour of fetching (see ``page_volume``), finished windows and open ones.

    A window is finished when the newest page is ``lateness`` past its end; it is then appended to the
    table in ``out``, once, and pages that come even later are dropped. Windows that are still open are
    counted from the pages themselves, of which only the newest are read.
    """
    static = spark.read.schema(HARVEST_PAGE).option("pathGlobFilter", file_glob).parquet(pages_folder)
    first = static.groupBy("source", "batch_id").agg(F.min("fetched_at").alias("first_fetch"))
    stream = page_stream(spark, pages_folder, file_glob, files_per_trigger).withWatermark("fetched_at", lateness)
    query = (
        page_volume(stream, first).writeStream.outputMode("append").format("parquet")
        .option("path", out).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    finished = spark.read.schema(MONITOR).parquet(out)
    # One watermark holds for all sources, so every open window begins after the last finished one.
    last = finished.agg(F.max("window_end").alias("end")).first()["end"]
    return finished.unionByName(page_volume(static if last is None else static.where(F.col("fetched_at") >= F.lit(last)), first))
