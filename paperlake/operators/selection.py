"""Corpus selection over the raw record tables, and landing summaries.

The predicates a harvester would send to the remote APIs (categories and date
ranges, phrases, concepts and citation minimums) are applied to the landed
tables instead, plus the sampling and capping rules used to size a corpus.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.functions.columns import doi_key, hex16, iso_date, space_trim, utc_instant
from paperlake.operators.etl import normalize_arxiv
from paperlake.operators.topk import top_k_per_group
from paperlake.schemas import SOURCES


def _date_in(d, date_from: date | None, date_to: date | None):
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (d >= F.lit(date_from))
    if date_to is not None:
        cond = cond & (d <= F.lit(date_to))
    return cond


def select_by_category(
    arxiv: DataFrame, categories: Sequence[str], date_from: date | None = None, date_to: date | None = None
) -> DataFrame:
    """arXiv rows in any listed category whose submission date lies in the inclusive range."""
    wanted = list(categories)
    in_category = F.exists("categories", lambda c: c.isin(wanted)) if wanted else F.lit(False)
    d = iso_date("published", bare_year=True)
    if date_from is None and date_to is None:
        in_range = F.lit(True)
    else:
        in_range = d.isNotNull() & _date_in(d, date_from, date_to)
    return arxiv.where(F.coalesce(in_category, F.lit(False)) & in_range)


WORD_CHAR = r"[\p{L}\p{N}_]"


def phrase_pattern(phrases: Sequence[str]) -> str:
    """A Java regex matching any phrase literally, lower-cased, with word boundaries."""
    alternatives = "|".join(re.escape(p.lower()) for p in phrases)
    return f"(?<!{WORD_CHAR})(?:{alternatives})(?!{WORD_CHAR})"


def select_by_phrase(pubmed: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """PubMed rows whose title or abstract contains any phrase as whole words, case ignored."""
    if not phrases:
        return pubmed.limit(0).select("pmid", "title", "abstract", "_batch_id")
    pattern = phrase_pattern(phrases)
    hit = F.coalesce(F.lower("title").rlike(pattern), F.lit(False)) | F.coalesce(
        F.lower("abstract").rlike(pattern), F.lit(False)
    )
    return pubmed.where(hit).select("pmid", "title", "abstract", "_batch_id")


def select_by_concept(
    openalex: DataFrame,
    concepts: Sequence[str] | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
    has_doi: bool = False,
    min_citations: int | None = None,
) -> DataFrame:
    """OpenAlex rows meeting every set clause: concept, date range, DOI present, citations."""
    cond = F.lit(True)
    if concepts:
        wanted = list(concepts)
        cond = cond & F.coalesce(F.exists("concepts", lambda c: c["id"].isin(wanted)), F.lit(False))
    if date_from is not None or date_to is not None:
        d = iso_date("publication_date")
        cond = cond & d.isNotNull() & _date_in(d, date_from, date_to)
    if has_doi:
        cond = cond & F.col("doi").isNotNull() & (F.col("doi") != F.lit(""))
    if min_citations:
        cond = cond & (F.col("cited_by_count") > F.lit(min_citations))
    return openalex.where(cond).select("openalex_id", "publication_date", "doi", "cited_by_count", "_batch_id")


YEAR_BINS = [
    # (first year, last year, weight) of the year-balanced sample, oldest first.
    (2015, 2017, 0.15),
    (2018, 2020, 0.20),
    (2021, 2022, 0.25),
    (2023, 2024, 0.40),
]
MIN_QUOTA = 20


def sample_quotas(
    max_records: int, start_year: int, end_year: int, bins: Sequence[tuple[int, int, float]] = YEAR_BINS
) -> list[tuple[int, int, int]]:
    """(first year, last year, quota) per kept bin; quotas never sum past ``max_records``."""
    inside = [(lo, hi) for lo, hi, _ in bins if lo >= start_year and hi <= end_year]
    if not inside:
        inside = [(start_year, end_year)]
    weights = [w for _, _, w in bins]
    out, used = [], 0
    for (lo, hi), w in zip(inside, weights):
        quota = max(MIN_QUOTA, math.floor(max_records * w))
        quota = max(0, min(quota, max_records - used))
        used += quota
        out.append((lo, hi, quota))
    return out


def year_balanced_sample(
    arxiv: DataFrame, max_records: int = 1000, start_year: int = 2015, end_year: int = 2024
) -> DataFrame:
    """A fixed-size sample spread over year bins, taken by hashed id within each bin.

    A bin is a hot group (a third of the rows can fall in one), so the per-bin
    top-k runs in two salted stages rather than sorting a bin in one task.
    """
    quotas = sample_quotas(max_records, start_year, end_year)
    latest = (
        normalize_arxiv(arxiv)
        .groupBy("source_id")
        .agg(F.max_by("year", F.struct("_ingested_at", "year")).alias("year"))
        .where(F.col("year").isNotNull())
    )
    bin_start, quota = None, None
    for lo, hi, q in reversed(quotas):
        inside = F.col("year").between(lo, hi)
        bin_start = F.when(inside, F.lit(lo)) if bin_start is None else F.when(inside, F.lit(lo)).otherwise(bin_start)
        quota = F.when(inside, F.lit(q)) if quota is None else F.when(inside, F.lit(q)).otherwise(quota)
    binned = latest.select(
        "source_id", "year", bin_start.alias("bin_start"), quota.alias("quota"), hex16("source_id").alias("h")
    ).where(F.col("bin_start").isNotNull())
    picked = top_k_per_group(binned, ["bin_start"], [F.col("h").asc()], "quota", rank_col="_r", salt_on=["h"])
    return picked.select("source_id", F.col("year").cast("int"), F.col("bin_start").cast("int"))


DEFAULT_CAPS = {"arxiv": 1000, "pubmed": 1000, "openalex": 1000}


def cap_per_source(raw: dict[str, DataFrame], caps: dict[str, int] = DEFAULT_CAPS) -> DataFrame:
    """At most ``caps[source]`` records per source, earliest landed first.

    Each source's cap is a literal, so the cut is a bounded top-k
    (``TakeOrderedAndProject``: at most ``cap`` rows per map task move).
    """
    parts = []
    for source, df in raw.items():
        cap = caps.get(source, 0)
        if not cap:
            continue
        id_col = SOURCES[source][2]
        rows = df.where(F.col(id_col).isNotNull()).select(
            F.lit(source).alias("source"),
            F.col(id_col).alias("native_id"),
            F.col("_batch_id").alias("batch_id"),
            utc_instant("_ingested_at").alias("ingested_at"),
        )
        parts.append(rows.orderBy("ingested_at", "native_id", "batch_id").limit(cap))
    if not parts:
        spark = next(iter(raw.values())).sparkSession
        return spark.createDataFrame([], "source string, native_id string, batch_id string, ingested_at timestamp")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


def _landed(raw: dict[str, DataFrame]) -> DataFrame:
    """All record rows of all sources in one shape: source, id, batch, references, authors, DOI."""
    parts = []
    for source, df in raw.items():
        id_col = SOURCES[source][2]
        refs = F.coalesce(F.size("referenced_works"), F.lit(0)) if "referenced_works" in df.columns else F.lit(0)
        parts.append(
            df.select(
                F.lit(source).alias("source"),
                F.col(id_col).alias("native_id"),
                F.col("_batch_id").alias("batch_id"),
                refs.cast("bigint").alias("refs"),
                F.transform("authors", lambda a: a["name"]).alias("names"),
                F.col("doi"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


def ingest_summary(raw: dict[str, DataFrame]) -> DataFrame:
    """Per source and in total: records, batches, references seen and rejected rows."""
    landed = _landed(raw)
    kept = F.col("native_id").isNotNull()
    per_source = landed.groupBy("source").agg(
        F.count_if(kept).alias("records"),
        F.countDistinct("batch_id").alias("batches"),
        F.sum(F.when(kept, F.col("refs")).otherwise(F.lit(0))).alias("references"),
        F.count_if(~kept).alias("rejected"),
    )
    per_source = per_source.select(
        "source", *[F.col(c).cast("bigint").alias(c) for c in ("records", "batches", "references", "rejected")]
    )
    spark = landed.sparkSession
    names = spark.createDataFrame([(s,) for s in SOURCES], "source string")
    per_source = F.broadcast(names).join(per_source, "source", "left").select(
        "source", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("records", "batches", "references", "rejected")]
    )
    # Batches are distinct per source, so the total of (source, batch) pairs is the sum.
    total = per_source.agg(*[F.sum(c).cast("bigint").alias(c) for c in ("records", "batches", "references", "rejected")])
    return per_source.unionByName(total.select(F.lit(None).cast("string").alias("source"), "*"))


def approx_corpus_overview(raw: dict[str, DataFrame], rsd: float = 0.005) -> DataFrame:
    """Per source: exact rows, approximate distinct ids, authors and DOI keys (HyperLogLog++).

    ``rsd`` 0.005 gives 2^16 registers, a standard error of about 0.4%, so the
    estimate is within 2% with well over 95% probability; the sketches merge
    map-side, so no distinct values are shuffled.
    """
    landed = _landed(raw).where(F.col("native_id").isNotNull())
    authors = landed.select("source", F.explode("names").alias("name")).where(F.col("name").isNotNull())
    stacked = landed.select(
        "source", F.lit(0).alias("kind"), "native_id", doi_key("doi").alias("v")
    ).unionAll(
        authors.select("source", F.lit(1).alias("kind"), F.lit(None).cast("string"),
                       F.lower(space_trim("name")).alias("v"))
    )
    k = F.col("kind")
    return stacked.groupBy("source").agg(
        F.count_if(k == 0).cast("bigint").alias("rows"),
        F.approx_count_distinct(F.when(k == 0, F.col("native_id")), rsd).cast("bigint").alias("distinct_ids"),
        F.approx_count_distinct(F.when(k == 1, F.col("v")), rsd).cast("bigint").alias("distinct_authors"),
        F.approx_count_distinct(F.when(k == 0, F.col("v")), rsd).cast("bigint").alias("distinct_dois"),
    )
