"""Reference SQL (DuckDB dialect) for corpus selection with the registered parameters.

The registered queries derive their parameters from the data (the most common
categories, title words and concepts); the SQL derives them the same way.
"""

from paperlake.operators.etl_reference import NORMALIZE_ARXIV_SQL, _iso_date

SELECT_BY_CATEGORY_SQL = f"""
WITH cats AS (
  SELECT c FROM (SELECT unnest(categories) AS c FROM arxiv_records) WHERE c IS NOT NULL
  GROUP BY c ORDER BY count(*) DESC, c LIMIT 3
)
SELECT * FROM arxiv_records
WHERE list_has_any(categories, (SELECT list(c) FROM cats))
  AND {_iso_date('published', True)} BETWEEN DATE '2015-01-01' AND DATE '2024-12-31'
"""

SELECT_BY_PHRASE_SQL = """
WITH words AS (
  SELECT w FROM (SELECT unnest(string_split_regex(lower(title), '[^\\p{L}\\p{N}_]+')) AS w FROM pubmed_records)
  WHERE length(w) >= 7 GROUP BY w ORDER BY count(*) DESC, w LIMIT 3
),
pattern AS (SELECT '(^|[^\\p{L}\\p{N}_])(' || string_agg(w, '|') || ')($|[^\\p{L}\\p{N}_])' AS p FROM words)
SELECT pmid, title, abstract, _batch_id FROM pubmed_records, pattern
WHERE coalesce(regexp_matches(lower(title), p), false) OR coalesce(regexp_matches(lower(abstract), p), false)
"""

SELECT_BY_CONCEPT_SQL = f"""
WITH ids AS (
  SELECT c FROM (SELECT unnest(concepts).id AS c FROM openalex_records) WHERE c IS NOT NULL
  GROUP BY c ORDER BY count(*) DESC, c LIMIT 3
)
SELECT openalex_id, publication_date, doi, cited_by_count, _batch_id
FROM openalex_records, (SELECT list(c) AS wanted FROM ids) w
WHERE len(list_filter(concepts, lambda x: list_contains(w.wanted, x.id))) > 0
  AND {_iso_date('publication_date')} BETWEEN DATE '2010-01-01' AND DATE '2025-12-31'
  AND doi IS NOT NULL AND doi <> '' AND cited_by_count > 5
"""

YEAR_BALANCED_SAMPLE_SQL = f"""
WITH norm AS ({NORMALIZE_ARXIV_SQL}),
latest AS (
  SELECT source_id, year FROM (
    SELECT source_id, year, row_number() OVER (
             PARTITION BY source_id ORDER BY _ingested_at DESC NULLS LAST, year DESC NULLS FIRST) AS r
    FROM norm
  ) WHERE r = 1 AND year IS NOT NULL
),
bins(lo, hi, quota) AS (VALUES (2015, 2017, 150), (2018, 2020, 200), (2021, 2022, 250), (2023, 2024, 400)),
binned AS (
  SELECT source_id, year, lo AS bin_start, quota,
         row_number() OVER (PARTITION BY lo ORDER BY left(sha256(source_id), 16)) AS r
  FROM latest JOIN bins ON year BETWEEN lo AND hi
)
SELECT source_id, year, bin_start FROM binned WHERE r <= quota
"""

REFERENCE_SQL = {
    "select_by_category": SELECT_BY_CATEGORY_SQL,
    "select_by_phrase": SELECT_BY_PHRASE_SQL,
    "select_by_concept": SELECT_BY_CONCEPT_SQL,
    "year_balanced_sample": YEAR_BALANCED_SAMPLE_SQL,
}
