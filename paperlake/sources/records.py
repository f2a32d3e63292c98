"""Loading the landed record tables and the other input tables by name.

Every table lives at ``{root}/{name}.parquet``.  Record tables are read with
their fixed schemas, so a column the files lack comes back as null instead of
changing the plan, and a missing table reads as empty.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paperlake.schemas import HARVEST_PAGE, SOURCES

WORD_LISTS = T.StructType([T.StructField("list_name", T.StringType()), T.StructField("word", T.StringType())])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def table_pattern(root: str, name: str) -> str:
    """The table's path as a pattern: streams read a table of one file or a folder of files by it."""
    return os.path.join(root, f"{{{name}.parquet}}")


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table; with a schema, a missing table is an empty DataFrame."""
    path = table_path(root, name)
    if schema is None:
        return spark.read.parquet(path)
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_records(spark: SparkSession, root: str, source: str) -> DataFrame:
    name, schema, _ = SOURCES[source]
    return read_table(spark, root, name, schema)


def read_all_records(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three record tables keyed by source name."""
    return {source: read_records(spark, root, source) for source in SOURCES}


def read_word_lists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "word_lists", WORD_LISTS)


def read_harvest_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "harvest_pages", HARVEST_PAGE)


# Curated tables and marts a build may have written below one folder.
CURATED_TABLES = ["works", "authors", "work_authors", "venues", "citations", "topics", "work_topics", "metrics"]
MART_TABLES = [
    "topic_trends", "emerging_topics", "top_papers", "top_authors", "yearly_stats", "field_stats", "overall_stats",
]


def load_tables(spark: SparkSession, *roots: str) -> list[str]:
    """Expose every curated or mart table found under ``roots`` as a temporary SQL view.

    Missing tables are skipped; returns the names of the registered views, so
    SQL over them (``spark.sql("SELECT ... FROM works")``) runs on Spark.
    """
    registered = []
    for name in CURATED_TABLES + MART_TABLES:
        for root in roots:
            path = os.path.join(root, name)
            if _exists(spark, path):
                spark.read.parquet(path).createOrReplaceTempView(name)
                registered.append(name)
                break
    return registered


def list_tables(spark: SparkSession, registered: list[str]) -> DataFrame:
    """One row per known table: its view's name, whether it was registered, and its rows (null if not)."""
    rows = [
        spark.table(name).agg(F.lit(name).alias("view_name"), F.lit(True).alias("available"), F.count("*").cast("bigint").alias("row_count"))
        if name in registered
        else spark.range(1).select(F.lit(name).alias("view_name"), F.lit(False).alias("available"), F.lit(None).cast("bigint").alias("row_count"))
        for name in CURATED_TABLES + MART_TABLES
    ]
    return reduce(DataFrame.unionAll, rows)
