"""Reference SQL (DuckDB dialect) for the normalisation and curated-table queries.

Each constant states, over the raw record tables registered as views under
their own names, what the matching operator chain in ``etl`` returns.  The
shared common-table expressions are spelled out once and prefixed to each
query; the tests run both engines and compare the results as multisets.
"""

ISO_INSTANT_PATTERN = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?"


def _iso_date(col: str, bare_year: bool = False) -> str:
    year = f"WHEN regexp_full_match({col}, '\\d{{4}}') THEN make_date({col}::INT, 1, 1) " if bare_year else ""
    return (
        f"CASE {year}WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        f"OR regexp_full_match({col}, '{ISO_INSTANT_PATTERN}') "
        f"THEN try_cast(left({col}, 10) AS DATE) END"
    )


NORMALIZE_ARXIV_SQL = f"""
SELECT 'arxiv:' || arxiv_id AS source_id, 'arxiv' AS source, title, abstract, authors,
       categories AS fields, primary_category AS primary_field,
       {_iso_date('published', True)} AS pub_date,
       year({_iso_date('published', True)})::INT AS year,
       doi, journal_ref AS venue_name, CAST(NULL AS VARCHAR[]) AS referenced_works,
       try_cast(_ingested_at AS TIMESTAMP) AS _ingested_at
FROM arxiv_records WHERE arxiv_id IS NOT NULL
"""

NORMALIZE_PUBMED_SQL = f"""
SELECT 'pmid:' || pmid AS source_id, 'pubmed' AS source, title, abstract, authors,
       coalesce(list_transform(mesh_terms, lambda m: m.term), []) AS fields,
       mesh_terms[1].term AS primary_field,
       {_iso_date('pub_date')} AS pub_date,
       year({_iso_date('pub_date')})::INT AS year,
       doi, journal AS venue_name, CAST(NULL AS VARCHAR[]) AS referenced_works,
       try_cast(_ingested_at AS TIMESTAMP) AS _ingested_at
FROM pubmed_records WHERE pmid IS NOT NULL
"""

NORMALIZE_OPENALEX_SQL = f"""
SELECT 'openalex:' || openalex_id AS source_id, 'openalex' AS source, title, abstract,
       list_transform(authors, lambda a: {{'name': a.name, 'affiliation': a.affiliations[1]}}) AS authors,
       list_transform(concepts, lambda c: c.name) AS fields,
       concepts[1].name AS primary_field,
       {_iso_date('publication_date')} AS pub_date,
       publication_year AS year,
       doi, venue.name AS venue_name, referenced_works,
       try_cast(_ingested_at AS TIMESTAMP) AS _ingested_at
FROM openalex_records WHERE openalex_id IS NOT NULL
"""

CURATED_CTES = f"""
WITH unified AS (
  SELECT left(sha256(source_id), 16) AS work_id, * FROM (
    ({NORMALIZE_ARXIV_SQL}) UNION ALL BY NAME ({NORMALIZE_PUBMED_SQL}) UNION ALL BY NAME ({NORMALIZE_OPENALEX_SQL})
  )
),
keyed AS (
  SELECT *, CASE WHEN trim(regexp_replace(lower(doi), '^https?://doi\\.org/', '')) <> ''
    THEN regexp_replace(lower(doi), '^https?://doi\\.org/', '') END AS dkey
  FROM unified
),
sid_key AS (
  SELECT source_id, dkey FROM (
    SELECT source_id, dkey,
           row_number() OVER (PARTITION BY source_id ORDER BY _ingested_at DESC NULLS LAST, dkey DESC) AS rn
    FROM keyed WHERE dkey IS NOT NULL
  ) WHERE rn = 1
),
ranked AS (
  SELECT k.*, row_number() OVER (
           PARTITION BY coalesce('doi:' || s.dkey, 'id:' || k.source_id)
           ORDER BY (k.source = 'openalex') DESC, k._ingested_at DESC NULLS LAST, k.source_id,
                    k.title NULLS LAST, k.abstract NULLS LAST, k.doi NULLS LAST, k.primary_field NULLS LAST,
                    k.venue_name NULLS LAST, k.pub_date NULLS LAST, k.year NULLS LAST, k.fields NULLS LAST) AS rn
  FROM keyed k LEFT JOIN sid_key s ON s.source_id = k.source_id
),
deduped AS (SELECT * EXCLUDE (dkey, rn) FROM ranked WHERE rn = 1),
works AS (
  SELECT work_id, source_id, source, title, abstract, fields, primary_field, pub_date, year, doi,
         CASE WHEN venue_name IS NOT NULL THEN left(sha256(lower(trim(venue_name))), 16) END AS venue_id,
         venue_name
  FROM deduped
),
slots AS (
  SELECT work_id, (s.pos - 1)::INT AS position, authors[s.pos].name AS name,
         authors[s.pos].affiliation AS affiliation
  FROM deduped, LATERAL (SELECT unnest(generate_series(1, len(authors))) AS pos) s
),
named_slots AS (
  SELECT work_id, position, left(sha256(lower(trim(name))), 16) AS author_id, name, affiliation
  FROM slots WHERE name IS NOT NULL AND trim(name) <> ''
),
refs AS (SELECT DISTINCT work_id AS citing, unnest(referenced_works) AS r FROM deduped),
ids AS (SELECT source_id, work_id FROM deduped),
citations AS (
  SELECT DISTINCT citing AS citing_work_id, cited_work_id FROM (
    SELECT refs.citing, ids.work_id AS cited_work_id FROM refs JOIN ids ON ids.source_id = refs.r
    UNION ALL
    SELECT refs.citing, ids.work_id FROM refs JOIN ids ON ids.source_id = 'openalex:' || refs.r
  )
)
"""

UNIFY_WORKS_SQL = CURATED_CTES + "SELECT * FROM unified"
DEDUP_WORKS_SQL = CURATED_CTES + "SELECT * FROM deduped"
BUILD_WORKS_SQL = CURATED_CTES + "SELECT * FROM works"
BUILD_WORK_AUTHORS_SQL = CURATED_CTES + "SELECT work_id, author_id, position FROM named_slots"
BUILD_AUTHORS_SQL = CURATED_CTES + """
SELECT author_id, name, affiliation FROM (
  SELECT author_id, name, affiliation, row_number() OVER (
           PARTITION BY author_id ORDER BY affiliation IS NULL, name, affiliation) AS rn
  FROM named_slots
) WHERE rn = 1
"""
BUILD_VENUES_SQL = CURATED_CTES + """
SELECT venue_id, min(venue_name) AS name FROM works WHERE venue_name IS NOT NULL GROUP BY venue_id
"""
BUILD_CITATIONS_SQL = CURATED_CTES + "SELECT * FROM citations"
VALID_EDGES_SQL = BUILD_CITATIONS_SQL
CITATION_COUNTS_SQL = CURATED_CTES + """
SELECT w.work_id, coalesce(c.n, 0)::BIGINT AS citation_count
FROM works w LEFT JOIN (SELECT cited_work_id, count(*) AS n FROM citations GROUP BY 1) c
  ON c.cited_work_id = w.work_id
"""
WORK_LINKS_SQL = CURATED_CTES + """
SELECT work_id,
  CASE WHEN source = 'arxiv' THEN 'https://arxiv.org/abs/' || substr(source_id, instr(source_id, ':') + 1)
       WHEN source = 'pubmed' THEN 'https://pubmed.ncbi.nlm.nih.gov/' || substr(source_id, instr(source_id, ':') + 1) || '/'
       WHEN trim(doi) <> '' THEN 'https://doi.org/' || regexp_replace(lower(doi), '^https?://doi\\.org/', '')
  END AS landing_url,
  CASE WHEN source = 'arxiv' THEN 'https://arxiv.org/pdf/' || substr(source_id, instr(source_id, ':') + 1) || '.pdf'
  END AS pdf_url
FROM works
"""

REFERENCE_SQL = {
    "normalize_arxiv": NORMALIZE_ARXIV_SQL,
    "normalize_pubmed": NORMALIZE_PUBMED_SQL,
    "normalize_openalex": NORMALIZE_OPENALEX_SQL,
    "unify_works": UNIFY_WORKS_SQL,
    "dedup_works": DEDUP_WORKS_SQL,
    "build_works": BUILD_WORKS_SQL,
    "etl_curated_build": BUILD_WORKS_SQL,
    "build_work_authors": BUILD_WORK_AUTHORS_SQL,
    "build_authors": BUILD_AUTHORS_SQL,
    "build_venues": BUILD_VENUES_SQL,
    "build_citations": BUILD_CITATIONS_SQL,
    "valid_edges": VALID_EDGES_SQL,
    "citation_counts": CITATION_COUNTS_SQL,
    "work_links": WORK_LINKS_SQL,
}
