"""Normalisation, entity resolution and the curated tables.

The three record sources are mapped onto one normalised record shape, stacked,
deduplicated across sources and re-harvests by normalised DOI, and split into
the curated ``works``, ``work_authors``, ``authors``, ``venues`` and
``citations`` tables.  Identifiers are content hashes (first 16 hex digits of
SHA-256), so every table can be rebuilt independently and joins never need a
sequence generator.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.functions.columns import (
    blank_to_null,
    doi_key,
    hex16,
    iso_date,
    name_key,
    space_trim,
    utc_instant,
)
from paperlake.schemas import NORMALIZED, WORKS_COLUMNS

NAME_AFFILIATION = "array<struct<name:string,affiliation:string>>"


def _normalized(df: DataFrame, *extra: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in NORMALIZED.fields], *extra)


def normalize_arxiv(raw: DataFrame) -> DataFrame:
    """arXiv records in the normalised shape: categories as fields, journal_ref as venue."""
    pub_date = iso_date("published", bare_year=True)
    return _normalized(
        raw.where(F.col("arxiv_id").isNotNull()).select(
            F.concat(F.lit("arxiv:"), "arxiv_id").alias("source_id"),
            F.lit("arxiv").alias("source"),
            "title",
            "abstract",
            F.col("authors").cast(NAME_AFFILIATION).alias("authors"),
            F.col("categories").alias("fields"),
            F.col("primary_category").alias("primary_field"),
            pub_date.alias("pub_date"),
            F.year(pub_date).alias("year"),
            "doi",
            F.col("journal_ref").alias("venue_name"),
            F.lit(None).cast("array<string>").alias("referenced_works"),
            utc_instant("_ingested_at").alias("_ingested_at"),
        )
    )


def normalize_pubmed(raw: DataFrame) -> DataFrame:
    """PubMed records in the normalised shape: MeSH headings as fields, journal as venue."""
    fields = F.coalesce(F.transform("mesh_terms", lambda m: m["term"]), F.array().cast("array<string>"))
    pub_date = iso_date("pub_date")
    return _normalized(
        raw.where(F.col("pmid").isNotNull()).select(
            F.concat(F.lit("pmid:"), "pmid").alias("source_id"),
            F.lit("pubmed").alias("source"),
            "title",
            "abstract",
            F.col("authors").cast(NAME_AFFILIATION).alias("authors"),
            fields.alias("fields"),
            F.try_element_at(fields, F.lit(1)).alias("primary_field"),
            pub_date.alias("pub_date"),
            F.year(pub_date).alias("year"),
            "doi",
            F.col("journal").alias("venue_name"),
            F.lit(None).cast("array<string>").alias("referenced_works"),
            utc_instant("_ingested_at").alias("_ingested_at"),
        )
    )


def normalize_openalex(raw: DataFrame, with_orcids: bool = False) -> DataFrame:
    """OpenAlex records in the normalised shape; the only source that carries references.

    ``with_orcids`` adds ``orcids``, the ORCID of each author slot as the source gives it.
    """
    authors = F.transform(
        "authors",
        lambda a: F.struct(
            a["name"].alias("name"),
            F.try_element_at(a["affiliations"], F.lit(1)).alias("affiliation"),
        ),
    )
    fields = F.transform("concepts", lambda c: c["name"])
    return _normalized(
        raw.where(F.col("openalex_id").isNotNull()).select(
            F.concat(F.lit("openalex:"), "openalex_id").alias("source_id"),
            F.lit("openalex").alias("source"),
            "title",
            "abstract",
            authors.alias("authors"),
            fields.alias("fields"),
            F.try_element_at(fields, F.lit(1)).alias("primary_field"),
            iso_date("publication_date").alias("pub_date"),
            F.col("publication_year").alias("year"),
            "doi",
            F.col("venue.name").alias("venue_name"),
            "referenced_works",
            utc_instant("_ingested_at").alias("_ingested_at"),
            F.col("authors.orcid").alias("orcids"),
        ),
        *(["orcids"] if with_orcids else []),
    )


NORMALIZERS = {"arxiv": normalize_arxiv, "pubmed": normalize_pubmed, "openalex": normalize_openalex}


def unify_works(*normalized: DataFrame) -> DataFrame:
    """Bag union of normalised record sets, each row with its hashed ``work_id``."""
    stacked = reduce(lambda a, b: a.unionByName(b), normalized)
    return stacked.select(hex16("source_id").alias("work_id"), *[f.name for f in NORMALIZED.fields])


def unify_sources(raw: dict[str, DataFrame]) -> DataFrame:
    """Normalise each available source and stack them."""
    return unify_works(*[NORMALIZERS[s](df) for s, df in raw.items()])


def unify_with_orcids(raw: dict[str, DataFrame]) -> DataFrame:
    """The stacked records with ``orcids``, the ORCID of each author slot; null for sources without any."""
    parts = [normalize_openalex(df, True) if s == "openalex" else NORMALIZERS[s](df).withColumn("orcids", F.lit(None).cast("array<string>")) for s, df in raw.items()]
    return reduce(DataFrame.unionByName, parts).withColumn("work_id", hex16("source_id"))


# Columns compared, in order, when rows of one source id landed at the same instant differ.
TIEBREAK_COLUMNS = ["title", "abstract", "doi", "primary_field", "venue_name", "pub_date", "year", "fields"]


def row_tiebreak():
    """Final tie-breakers between different rows of one source id landed at the same instant."""
    return [F.col(c).asc_nulls_last() for c in TIEBREAK_COLUMNS]


def with_work_key(unified: DataFrame) -> DataFrame:
    """The records with ``_key``, which is equal for all records of one work.

    It is the normalised DOI of the source id's latest row that has one, else the
    source id, so all landings of a source id fall under one key.
    """
    row_key = doi_key("doi")
    latest_key = F.max_by(row_key, F.when(row_key.isNotNull(), F.struct("_ingested_at", row_key))).over(
        Window.partitionBy("source_id")
    )
    return unified.withColumn(
        "_key",
        F.when(latest_key.isNotNull(), F.concat(F.lit("doi:"), latest_key)).otherwise(
            F.concat(F.lit("id:"), F.col("source_id"))
        ),
    )


def dedup_works(unified: DataFrame) -> DataFrame:
    """One whole record per work.

    Records are matched by ``with_work_key``.  Per key the
    OpenAlex row wins, then the latest landing, then the smallest source id, then
    (for re-landings at the same instant) the smallest values of ``TIEBREAK_COLUMNS``.
    Two windows, hence two shuffles: by ``source_id`` and by the key.  Neither key
    is hot: a DOI or a source id names one paper.
    """
    order = Window.partitionBy("_key").orderBy(
        (F.col("source") == "openalex").desc_nulls_last(),
        F.col("_ingested_at").desc_nulls_last(),
        F.col("source_id").asc(),
        *row_tiebreak(),
    )
    return with_work_key(unified).withColumn("_rn", F.row_number().over(order)).where("_rn = 1").drop("_rn", "_key")


def build_works(deduped: DataFrame) -> DataFrame:
    """The twelve-column curated works table; ``venue_id`` is a function of the name, so no join."""
    venue_id = F.when(F.col("venue_name").isNotNull(), name_key("venue_name"))
    return deduped.withColumn("venue_id", venue_id).select(*WORKS_COLUMNS)


def author_slots(deduped: DataFrame, *kept: str) -> DataFrame:
    """Every named author slot: work_id, position (original index), author_id, name, affiliation, and ``kept`` columns."""
    slots = deduped.select("work_id", F.posexplode("authors").alias("position", "author"), *kept)
    return slots.where(
        F.col("author.name").isNotNull() & (space_trim("author.name") != F.lit(""))
    ).select(
        "work_id",
        F.col("position").cast("int").alias("position"),
        name_key("author.name").alias("author_id"),
        F.col("author.name").alias("name"),
        F.col("author.affiliation").alias("affiliation"),
        *kept,
    )


def build_work_authors(deduped: DataFrame) -> DataFrame:
    return author_slots(deduped).select("work_id", "author_id", "position")


def build_authors(deduped: DataFrame) -> DataFrame:
    """One name and affiliation per author id, preferring slots that have an affiliation.

    ``min_by`` is a partial aggregate, so a prolific author's many slots are
    combined map-side before the shuffle.
    """
    slots = author_slots(deduped)
    best = F.min_by(
        F.struct("name", "affiliation"),
        F.struct(F.col("affiliation").isNull(), F.col("name"), F.col("affiliation")),
    )
    return slots.groupBy("author_id").agg(best.alias("a")).select("author_id", "a.name", "a.affiliation")


def build_venues(works: DataFrame) -> DataFrame:
    return (
        works.where(F.col("venue_name").isNotNull())
        .groupBy("venue_id")
        .agg(F.min("venue_name").alias("name"))
    )


def build_citations(deduped: DataFrame) -> DataFrame:
    """Resolved citing-to-cited pairs between surviving works.

    A reference resolves to the work whose source id equals it or equals
    ``openalex:`` + it.  The join is an equi-join on the candidate source id; the
    much-cited works are hot keys on the reference side only, which adaptive
    execution splits (skew join) since the id side has one row per key.
    """
    refs = deduped.select(
        F.col("work_id").alias("citing_work_id"),
        F.explode(F.array_distinct("referenced_works")).alias("ref"),
    ).where(F.col("ref").isNotNull())
    candidates = refs.select(
        "citing_work_id",
        F.explode(F.array(F.col("ref"), F.concat(F.lit("openalex:"), F.col("ref")))).alias("sid"),
    )
    ids = deduped.select(F.col("source_id").alias("sid"), F.col("work_id").alias("cited_work_id"))
    return candidates.join(ids, "sid").select("citing_work_id", "cited_work_id").distinct()


def work_links(works: DataFrame) -> DataFrame:
    """Landing-page and PDF links from the source id and the normalised DOI."""
    native = F.expr("substr(source_id, instr(source_id, ':') + 1)")
    key = doi_key("doi")
    landing = (
        F.when(F.col("source") == "arxiv", F.concat(F.lit("https://arxiv.org/abs/"), native))
        .when(F.col("source") == "pubmed", F.concat(F.lit("https://pubmed.ncbi.nlm.nih.gov/"), native, F.lit("/")))
        .otherwise(F.when(key.isNotNull(), F.concat(F.lit("https://doi.org/"), key)))
    )
    pdf = F.when(F.col("source") == "arxiv", F.concat(F.lit("https://arxiv.org/pdf/"), native, F.lit(".pdf")))
    return works.select("work_id", landing.alias("landing_url"), pdf.alias("pdf_url"))


__all__ = [
    "normalize_arxiv", "normalize_pubmed", "normalize_openalex", "unify_works", "unify_sources",
    "dedup_works", "build_works", "build_work_authors", "build_authors", "build_venues",
    "build_citations", "work_links", "author_slots", "blank_to_null",
]
