"""Fixed schemas of the raw record tables and of the curated tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _arr(t):
    return T.ArrayType(t, True)


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


NAME_AFFILIATION = _struct(("name", S), ("affiliation", S))

LANDING_FIELDS = [("_ingested_at", S), ("_source", S), ("_batch_id", S), ("ingest_date", T.DateType())]

ARXIV_RECORD = _struct(
    ("arxiv_id", S), ("title", S), ("abstract", S), ("authors", _arr(NAME_AFFILIATION)),
    ("categories", _arr(S)), ("primary_category", S), ("published", S), ("updated", S),
    ("doi", S), ("journal_ref", S), ("comment", S), *LANDING_FIELDS,
)

MESH_TERM = _struct(("term", S), ("ui", S), ("major_topic", B))

PUBMED_RECORD = _struct(
    ("pmid", S), ("title", S), ("abstract", S), ("authors", _arr(NAME_AFFILIATION)),
    ("journal", S), ("pub_date", S), ("mesh_terms", _arr(MESH_TERM)), ("keywords", _arr(S)),
    ("doi", S), ("pmc_id", S), *LANDING_FIELDS,
)

OPENALEX_AUTHOR = _struct(
    ("openalex_id", S), ("name", S), ("orcid", S), ("position", S), ("affiliations", _arr(S)),
)
OPENALEX_CONCEPT = _struct(("id", S), ("name", S), ("level", I), ("score", T.FloatType()))
OPENALEX_VENUE = _struct(("id", S), ("name", S), ("type", S), ("issn", S))

OPENALEX_RECORD = _struct(
    ("openalex_id", S), ("doi", S), ("title", S), ("publication_year", I), ("publication_date", S),
    ("type", S), ("cited_by_count", I), ("authors", _arr(OPENALEX_AUTHOR)),
    ("concepts", _arr(OPENALEX_CONCEPT)), ("venue", OPENALEX_VENUE),
    ("referenced_works", _arr(S)), ("related_works", _arr(S)), ("abstract", S),
    ("is_oa", B), ("oa_status", S), ("oa_url", S), *LANDING_FIELDS,
)

# Per source: record table name, schema and native id column.
SOURCES = {
    "arxiv": ("arxiv_records", ARXIV_RECORD, "arxiv_id"),
    "pubmed": ("pubmed_records", PUBMED_RECORD, "pmid"),
    "openalex": ("openalex_records", OPENALEX_RECORD, "openalex_id"),
}

NORMALIZED = _struct(
    ("source_id", S), ("source", S), ("title", S), ("abstract", S), ("authors", _arr(NAME_AFFILIATION)),
    ("fields", _arr(S)), ("primary_field", S), ("pub_date", T.DateType()), ("year", I), ("doi", S),
    ("venue_name", S), ("referenced_works", _arr(S)), ("_ingested_at", T.TimestampType()),
)

WORKS_COLUMNS = [
    "work_id", "source_id", "source", "title", "abstract", "fields", "primary_field",
    "pub_date", "year", "doi", "venue_id", "venue_name",
]

HARVEST_PAGE = _struct(
    ("page_id", L), ("source", S), ("batch_id", S), ("request_cursor", S),
    ("fetched_at", T.TimestampType()), ("http_status", I), ("payload", S),
)
