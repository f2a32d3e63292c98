"""Reference SQL (DuckDB dialect) for the corpus statistics and landing summaries.

Each query builds on the curated-table expressions of ``etl_reference`` over
the raw record tables; the tests compare them with the ``stats`` and
``selection`` operators.
"""

from paperlake.operators.etl_reference import CURATED_CTES

YEARLY_STATS_SQL = CURATED_CTES + """
SELECT year, count(*)::BIGINT AS paper_count, count(DISTINCT primary_field)::BIGINT AS field_count
FROM works WHERE year IS NOT NULL GROUP BY year
"""

FIELD_YEAR_STATS_SQL = CURATED_CTES + """
SELECT primary_field, year, count(*)::BIGINT AS paper_count FROM works GROUP BY primary_field, year
"""

TOP_FIELDS_SQL = CURATED_CTES + """
SELECT primary_field, count(*)::BIGINT AS paper_count FROM works WHERE primary_field IS NOT NULL
GROUP BY primary_field ORDER BY paper_count DESC, primary_field LIMIT 20
"""

FIELD_SHARE_SQL = CURATED_CTES + """,
groups AS (SELECT primary_field, count(*) AS n FROM works GROUP BY primary_field),
field_rank AS (SELECT *, row_number() OVER (ORDER BY n DESC, primary_field NULLS LAST) AS r FROM groups),
total AS (SELECT count(*) AS t FROM works)
SELECT primary_field, false AS is_other, n::BIGINT AS paper_count, 100.0 * n / t AS percent
FROM field_rank, total WHERE r <= 7
UNION ALL
SELECT 'Other', true, sum(n)::BIGINT, 100.0 * sum(n) / any_value(t)
FROM field_rank, total WHERE r > 7 HAVING count(*) > 0
"""

SOURCE_SHARE_SQL = CURATED_CTES + """
SELECT source, count(*)::BIGINT AS paper_count, (100.0 * count(*) / sum(count(*)) OVER ())::DOUBLE AS percent
FROM works GROUP BY source
"""

YEAR_SOURCE_MATRIX_SQL = CURATED_CTES + """
SELECT year, count(*) FILTER (WHERE source = 'arxiv')::BIGINT AS arxiv,
       count(*) FILTER (WHERE source = 'pubmed')::BIGINT AS pubmed,
       count(*) FILTER (WHERE source = 'openalex')::BIGINT AS openalex
FROM works WHERE year IS NOT NULL GROUP BY year
"""

YEAR_DISTRIBUTION_SQL = CURATED_CTES + """,
latest AS (SELECT year, count(*) AS n FROM works WHERE year IS NOT NULL GROUP BY year ORDER BY year DESC LIMIT 20)
SELECT year, n::BIGINT AS paper_count, round(100.0 * n / sum(n) OVER (), 1)::DOUBLE AS percent FROM latest
"""

SOURCE_DISTRIBUTION_SQL = CURATED_CTES + """
SELECT coalesce(source, 'unknown') AS source, count(*)::BIGINT AS paper_count,
       round(100.0 * count(*) / sum(count(*)) OVER (), 1)::DOUBLE AS percent
FROM works GROUP BY 1
"""

MISSING_RATES_SQL = CURATED_CTES + """
SELECT count(*)::BIGINT AS total,
  coalesce(round(100.0 * count(*) FILTER (WHERE abstract IS NULL OR trim(abstract) = '') / nullif(count(*), 0), 1), 0.0)::DOUBLE AS no_abstract_pct,
  coalesce(round(100.0 * count(*) FILTER (WHERE doi IS NULL OR trim(doi) = '') / nullif(count(*), 0), 1), 0.0)::DOUBLE AS no_doi_pct,
  coalesce(round(100.0 * count(*) FILTER (WHERE source IS NULL OR trim(source) = '') / nullif(count(*), 0), 1), 0.0)::DOUBLE AS no_source_pct,
  coalesce(round(100.0 * count(*) FILTER (WHERE year IS NULL) / nullif(count(*), 0), 1), 0.0)::DOUBLE AS no_year_pct
FROM works
"""

YEAR_BALANCE_SQL = CURATED_CTES + """,
latest AS (SELECT year, count(*) AS n FROM works WHERE year IS NOT NULL GROUP BY year ORDER BY year DESC LIMIT 20),
dist AS (SELECT year, n, round(100.0 * n / sum(n) OVER (), 1)::DOUBLE AS pct FROM latest)
SELECT 2025 AS watched_year,
  coalesce((SELECT n FROM dist WHERE year = 2025), 0)::BIGINT AS watched_count,
  coalesce((SELECT pct FROM dist WHERE year = 2025), 0.0)::DOUBLE AS watched_pct,
  (SELECT count(*) FROM works WHERE year >= 2024)::BIGINT AS recent_works,
  coalesce((SELECT pct FROM dist WHERE year = 2025), 0.0) <= 25 AS balanced
"""

OVERALL_STATS_SQL = CURATED_CTES + """
SELECT count(*)::BIGINT AS total_works,
  (count(DISTINCT year) + max(CASE WHEN year IS NULL THEN 1 ELSE 0 END))::BIGINT AS years_covered,
  count(DISTINCT source)::BIGINT AS sources,
  (SELECT count(*) FROM citations)::BIGINT AS total_citations
FROM works
"""

CITATION_HISTOGRAM_SQL = CURATED_CTES + """,
counts AS (
  SELECT w.work_id, coalesce(c.n, 0) AS n FROM works w
  LEFT JOIN (SELECT cited_work_id, count(*) AS n FROM citations GROUP BY 1) c ON c.cited_work_id = w.work_id
),
buckets(bucket_order, bucket, lo, hi) AS (
  VALUES (1, '0', 0, 0), (2, '1-5', 1, 5), (3, '6-10', 6, 10), (4, '11-25', 11, 25),
         (5, '26-50', 26, 50), (6, '51-100', 51, 100), (7, '100+', 101, NULL)
)
SELECT bucket_order, bucket, count(counts.work_id)::BIGINT AS works
FROM buckets LEFT JOIN counts ON counts.n >= lo AND (hi IS NULL OR counts.n <= hi)
GROUP BY bucket_order, bucket
"""

_LANDED = """
WITH landed AS (
  SELECT 'arxiv' AS source, arxiv_id AS native_id, _batch_id, 0 AS refs, _ingested_at FROM arxiv_records
  UNION ALL SELECT 'pubmed', pmid, _batch_id, 0, _ingested_at FROM pubmed_records
  UNION ALL SELECT 'openalex', openalex_id, _batch_id, coalesce(len(referenced_works), 0), _ingested_at
  FROM openalex_records
),
per_source AS (
  SELECT s.source,
    count(native_id)::BIGINT AS records,
    count(DISTINCT _batch_id)::BIGINT AS batches,
    coalesce(sum(refs) FILTER (WHERE native_id IS NOT NULL), 0)::BIGINT AS "references",
    count(*) FILTER (WHERE native_id IS NULL AND _batch_id IS NOT NULL)::BIGINT AS rejected
  FROM (VALUES ('arxiv'), ('pubmed'), ('openalex')) s(source) LEFT JOIN landed USING (source)
  GROUP BY s.source
)
"""

INGEST_SUMMARY_SQL = _LANDED + """
SELECT * FROM per_source
UNION ALL
SELECT NULL, sum(records)::BIGINT, sum(batches)::BIGINT, sum("references")::BIGINT, sum(rejected)::BIGINT
FROM per_source
"""

CAP_PER_SOURCE_SQL = _LANDED + """
SELECT source, native_id, _batch_id AS batch_id, try_cast(_ingested_at AS TIMESTAMP) AS ingested_at FROM (
  SELECT *, row_number() OVER (
           PARTITION BY source ORDER BY try_cast(_ingested_at AS TIMESTAMP), native_id, _batch_id) AS r
  FROM landed WHERE native_id IS NOT NULL
) WHERE r <= 1000
"""

REFERENCE_SQL = {
    "ingest_summary": INGEST_SUMMARY_SQL,
    "cap_per_source": CAP_PER_SOURCE_SQL,
}
