"""Reference SQL (DuckDB dialect) for unstemmed BM25 search and the substring fallback.

``BM25_UNSTEMMED_SQL`` reads a ``documents`` relation (work_id, title, abstract,
primary_field), ``search_requests`` and a one-row ``stop`` relation whose
``words`` column is the stop-word list.
"""

from paperlake.operators.etl_reference import CURATED_CTES

BM25_UNSTEMMED_SQL = """
WITH docs AS (SELECT * FROM documents),
fields AS (
  SELECT work_id, 'title' AS field, title AS txt FROM docs
  UNION ALL SELECT work_id, 'abstract', abstract FROM docs
  UNION ALL SELECT work_id, 'primary_field', primary_field FROM docs
),
toks AS (
  SELECT work_id, field, lower(t) AS token FROM (
    SELECT work_id, field, unnest(regexp_extract_all(txt, '[\\p{L}\\p{N}]+')) AS t FROM fields WHERE txt IS NOT NULL)
),
kept AS (
  SELECT toks.* FROM toks, stop WHERE field = 'primary_field' OR NOT list_contains(stop.words, token)
),
postings AS (SELECT field, token AS term, work_id, count(*) AS tf FROM kept GROUP BY ALL),
lens AS (SELECT field, work_id, count(*) AS len FROM kept GROUP BY ALL),
fstats AS (SELECT field, count(*) AS n, avg(len) AS avglen FROM lens GROUP BY field),
dfs AS (SELECT field, term, count(*) AS df FROM postings GROUP BY ALL),
reqs AS (SELECT DISTINCT request_id, q FROM search_requests WHERE NOT fuzzy AND q IS NOT NULL),
qtoks AS (
  SELECT DISTINCT request_id, f.field, lower(t) AS term FROM (
    SELECT request_id, unnest(regexp_extract_all(q, '[\\p{L}\\p{N}]+')) AS t FROM reqs
  ) r, (VALUES ('title'), ('abstract'), ('primary_field')) f(field), stop
  WHERE f.field = 'primary_field' OR NOT list_contains(stop.words, lower(t))
),
scored AS (
  SELECT q.request_id, p.work_id, p.field,
         sum(ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5)) * p.tf * 2.2
             / (p.tf + 1.2 * (0.25 + 0.75 * l.len / s.avglen))) AS fscore
  FROM qtoks q JOIN postings p USING (field, term) JOIN dfs d USING (field, term)
  JOIN lens l ON l.field = p.field AND l.work_id = p.work_id JOIN fstats s ON s.field = p.field
  GROUP BY ALL
)
SELECT request_id, work_id,
       max(fscore * CASE field WHEN 'title' THEN 3 WHEN 'primary_field' THEN 2 ELSE 1 END) AS score
FROM scored GROUP BY ALL
"""

SEARCH_SUBSTRING_SQL = CURATED_CTES + """,
reqs AS (
  SELECT DISTINCT ON (request_id) * FROM search_requests
  WHERE q IS NOT NULL AND q <> '' AND page >= 1 AND page_size BETWEEN 1 AND 100
),
hits AS (
  SELECT r.request_id, r.page, r.page_size, w.work_id, w.title, w.year, w.source
  FROM reqs r JOIN works w
    ON contains(lower(coalesce(w.title, '')), lower(r.q)) OR contains(lower(coalesce(w.abstract, '')), lower(r.q))
  WHERE (r.year_from IS NULL OR w.year >= r.year_from) AND (r.year_to IS NULL OR w.year <= r.year_to)
    AND (r.source IS NULL OR lower(w.source) = lower(r.source))
),
paged AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY work_id) AS position,
         count(*) OVER (PARTITION BY request_id) AS total_hits
  FROM hits
)
SELECT request_id, position::BIGINT AS position, work_id, title, year, source, 1.0::DOUBLE AS score,
       total_hits::BIGINT AS total_hits
FROM paged WHERE position > (page - 1) * page_size AND position <= page * page_size
"""

REFERENCE_SQL = {}
