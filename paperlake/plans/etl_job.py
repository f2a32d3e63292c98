"""The ETL job: landed records of the three sources to the five curated tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.operators import etl, graph
from paperlake.schemas import SOURCES
from paperlake.session import stored


@dataclass
class Curated:
    """The curated tables of one corpus, plus the deduplicated records they come from."""

    deduped: DataFrame
    works: DataFrame
    work_authors: DataFrame
    authors: DataFrame
    venues: DataFrame
    citations: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "works": self.works,
            "authors": self.authors,
            "work_authors": self.work_authors,
            "venues": self.venues,
            "citations": self.citations,
        }


def split_rejected(raw: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Per source: rows with a native id, and the rejected rows without one."""
    kept, rejected = {}, {}
    for source, df in raw.items():
        id_col = SOURCES[source][2]
        kept[source] = df.where(F.col(id_col).isNotNull())
        rejected[source] = df.where(F.col(id_col).isNull())
    return kept, rejected


def curate(raw: dict[str, DataFrame], persist: bool = True) -> Curated:
    """Normalise, unify and deduplicate the records and derive the curated tables.

    The deduplicated records feed all five tables, so they are computed once and
    checkpointed to the shared folder; the tables start from that copy.
    """
    deduped = etl.dedup_works(etl.unify_sources(raw))
    return curated_from(stored(deduped) if persist else deduped)


def curated_from(deduped: DataFrame) -> Curated:
    """The curated tables of deduplicated records."""
    works = etl.build_works(deduped)
    return Curated(
        deduped=deduped,
        works=works,
        work_authors=etl.build_work_authors(deduped),
        authors=etl.build_authors(deduped),
        venues=etl.build_venues(works),
        citations=etl.build_citations(deduped),
    )


def refresh(spark: SparkSession, earlier: dict[str, DataFrame], harvested: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Rebuild the curated tables under ``out_root`` from earlier records and newly harvested ones.

    Both sets count in full. Returns each curated work with its citation count, and ``from_page``,
    which tells whether its surviving record was harvested now.
    """
    unified = [etl.unify_sources(raw).withColumn("from_page", F.lit(new)) for raw, new in ((earlier, False), (harvested, True))]
    deduped = stored(etl.dedup_works(unified[0].unionByName(unified[1])))
    write_curated(curated_from(deduped), out_root)
    tables = read_curated(spark, out_root)
    counts = graph.citation_counts(tables["citations"], tables["works"])
    return (
        tables["works"].select("work_id", "source_id", "source", "title", "year", "doi")
        .join(counts, "work_id").join(deduped.select("work_id", "from_page"), "work_id")
    )


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace a Snappy Parquet table whole."""
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_curated(curated: Curated, out_root: str) -> None:
    """Write the five tables; works partitioned by year.

    Works are clustered by year before the write, so each task writes few year
    folders; a large year is split over several tasks.
    """
    write_table(curated.works.hint("rebalance", F.col("year")), f"{out_root}/works", partition_by="year")
    write_table(curated.authors, f"{out_root}/authors")
    write_table(curated.work_authors, f"{out_root}/work_authors")
    write_table(curated.venues, f"{out_root}/venues")
    write_table(curated.citations, f"{out_root}/citations")


def read_curated(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    from paperlake.schemas import WORKS_COLUMNS

    tables = {name: spark.read.parquet(f"{out_root}/{name}") for name in
              ("works", "authors", "work_authors", "venues", "citations")}
    tables["works"] = tables["works"].select(*WORKS_COLUMNS)
    return tables


def run_etl(spark: SparkSession, raw: dict[str, DataFrame], out_root: str) -> dict[str, DataFrame]:
    """Records to curated tables under ``out_root``; returns the written tables read back.

    Rows without a native id are written to ``out_root/_quarantine/<source>`` and
    counted in ``out_root/_quarantine_counts``; the counts are also returned under
    the key ``rejected``.
    """
    kept, rejected = split_rejected(raw)
    counts = None
    for source, df in rejected.items():
        write_table(df, f"{out_root}/_quarantine/{source}")
        c = spark.read.parquet(f"{out_root}/_quarantine/{source}").agg(F.count(F.lit(1)).alias("rejected"))
        c = c.select(F.lit(source).alias("source"), "rejected")
        counts = c if counts is None else counts.unionByName(c)
    write_table(counts.coalesce(1), f"{out_root}/_quarantine_counts")
    curated = curate(kept)
    write_curated(curated, out_root)
    tables = read_curated(spark, out_root)
    tables["rejected"] = spark.read.parquet(f"{out_root}/_quarantine_counts")
    return tables
