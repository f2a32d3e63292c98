"""The raw zone: landed records as gzip NDJSON, partitioned by source, ingest date and batch.

Layout: ``{root}/{source}/ingest_date=YYYY-MM-DD/batch=<batch_id>/part-*.json.gz``,
one file per batch.  Writes go through Spark's commit protocol, so readers
never see a partial file (uncommitted output lives under ``_temporary``, which
readers skip), and dynamic partition overwrite makes rewriting a batch replace
exactly that batch's file.  Reads apply each source's fixed schema.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paperlake.schemas import SOURCES

COMMITTED_FILES = "*.{json,json.gz}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def committed_folders(spark: SparkSession, root: str, key: str) -> list[str]:
    """The folders ``root/key=...`` whose write was finished."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{key}=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def partition_name(value: str) -> str:
    """A value as Spark writes it in the name of a partition folder."""
    return re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value)


def move_folder(spark: SparkSession, path: str, to: str) -> None:
    """Move a folder, if it is there."""
    jvm = spark.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(to)
    files = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(source):
        files.mkdirs(target.getParent())
        if not files.rename(source, target):
            raise OSError(f"could not move {path} to {to}")


def write_source(df: DataFrame, root: str, source: str) -> None:
    """Land one source's records; each (ingest date, batch) becomes one gzip NDJSON file.

    Rows are clustered by (ingest_date, batch) before the write so each batch is
    written by one task as one file; batches not in ``df`` are left untouched.
    """
    out = df.withColumn("batch", F.col("_batch_id"))
    (
        out.repartition("ingest_date", "batch")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .partitionBy("ingest_date", "batch")
        .json(f"{root}/{source}")
    )


def write_raw_zone(spark: SparkSession, records: dict[str, DataFrame], root: str) -> DataFrame:
    """Write every source's landed records; one row per written batch file with its record count."""
    for source, df in records.items():
        write_source(df, root, source)
    parts = []
    for source in records:
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", COMMITTED_FILES)
            .option("recursiveFileLookup", "true")
            .load(f"{root}/{source}")
            .select("path")
        )
        lines = read_source(spark, root, source).groupBy("ingest_date", "batch").agg(F.count(F.lit(1)).alias("records"))
        batches = files.select(
            F.regexp_extract("path", r"ingest_date=([^/]+)/", 1).cast("date").alias("ingest_date"),
            F.regexp_extract("path", r"batch=([^/]+)/", 1).alias("batch"),
        ).distinct()
        parts.append(
            batches.join(lines, ["ingest_date", "batch"], "left").select(
                F.lit(source).alias("source"), "ingest_date", F.col("batch").alias("batch_id"),
                F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_source(spark: SparkSession, root: str, source: str, ingest_date: str | None = None) -> DataFrame:
    """One source's committed lines with its fixed schema plus a ``_corrupt`` column.

    A missing source folder reads as empty.  With ``ingest_date`` only that
    date partition is listed and read (partition pruning).
    """
    _, schema, _ = SOURCES[source]
    fields = [f for f in schema.fields if f.name != "ingest_date"]
    read_schema = T.StructType(fields + [T.StructField("_corrupt", T.StringType())])
    out_schema = T.StructType(
        read_schema.fields + [T.StructField("ingest_date", T.DateType()), T.StructField("batch", T.StringType())]
    )
    base = f"{root}/{source}"
    if not path_exists(spark, base):
        return spark.createDataFrame([], out_schema).withColumn("_file", F.lit(None).cast("string"))
    reader = (
        spark.read.schema(out_schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt")
        .option("pathGlobFilter", COMMITTED_FILES)
        .option("basePath", base)
    )
    path = f"{base}/ingest_date={ingest_date}" if ingest_date else base
    if ingest_date and not path_exists(spark, path):
        return spark.createDataFrame([], out_schema).withColumn("_file", F.lit(None).cast("string"))
    return reader.json(path).withColumn("_file", F.input_file_name())


def read_raw_zone(
    spark: SparkSession, root: str, quarantine: str | None = None, ingest_date: str | None = None
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Kept records per source, and per-source counts of lines read, kept and rejected.

    A line is rejected when it is not valid JSON or has no native id; rejected
    lines are written with their file name to ``quarantine`` when given.
    """
    kept, counts = {}, []
    for source, (_, schema, id_col) in SOURCES.items():
        lines = read_source(spark, root, source, ingest_date).cache()
        bad = F.col("_corrupt").isNotNull() | F.col(id_col).isNull()
        if quarantine:
            # A line that parses but has no id is kept as the JSON of what was read.
            line = F.coalesce("_corrupt", F.to_json(F.struct(*[f.name for f in schema.fields])))
            lines.where(bad).select(F.lit(source).alias("source"), "_file", line.alias("_corrupt")).write.mode("append").parquet(
                quarantine
            )
        kept[source] = lines.where(~bad).select(*[f.name for f in schema.fields])
        counts.append(
            lines.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(bad).alias("rows_rejected")).select(
                F.lit(source).alias("source"),
                F.col("rows_read").cast("bigint"),
                (F.col("rows_read") - F.col("rows_rejected")).cast("bigint").alias("rows_kept"),
                F.col("rows_rejected").cast("bigint"),
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return kept, out


def raw_zone_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per source: committed file count, bytes, MiB (2 places) and date partitions.

    Uses the binary-file source with only path and length selected, so file
    contents are never read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", COMMITTED_FILES)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length")
    )
    rel = F.regexp_extract("path", r"/([^/]+)/ingest_date=([^/]+)/", 1)
    day = F.regexp_extract("path", r"/ingest_date=([^/]+)/", 1)
    return (
        files.select(rel.alias("source"), day.alias("day"), "length")
        .where(F.col("source") != F.lit(""))
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("length").alias("bytes"),
            F.countDistinct("day").alias("partitions"),
        )
        .select(
            "source", F.col("files").cast("bigint"), F.col("bytes").cast("bigint"),
            F.round(F.col("bytes") / F.lit(1024.0 * 1024.0), 2).alias("mib"), F.col("partitions").cast("bigint"),
        )
    )
