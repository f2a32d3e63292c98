"""Reference SQL (DuckDB dialect) for related works, duplicates and the co-authorship network."""

from paperlake.operators.etl_reference import CURATED_CTES

RELATED_PAPERS_SQL = CURATED_CTES + """,
listed AS (
  SELECT DISTINCT work_id, regexp_replace(ref, '^openalex:', '') AS ref
  FROM (SELECT work_id, unnest(referenced_works) AS ref FROM deduped) WHERE ref IS NOT NULL
),
sizes AS (SELECT work_id, count(*) AS n FROM listed GROUP BY 1),
pairs AS (
  SELECT a.work_id, b.work_id AS related_work_id, count(*) AS shared
  FROM listed a JOIN listed b USING (ref) WHERE a.work_id <> b.work_id GROUP BY 1, 2
),
compared AS (
  SELECT p.*, p.shared / (x.n + y.n - p.shared) AS similarity
  FROM pairs p JOIN sizes x ON x.work_id = p.work_id JOIN sizes y ON y.work_id = p.related_work_id
)
SELECT work_id, row_number() OVER (PARTITION BY work_id ORDER BY similarity DESC, related_work_id) AS position,
       related_work_id, shared, similarity
FROM compared WHERE similarity >= 0.1 QUALIFY position <= 10
"""

COLLABORATION_NETWORK_SQL = CURATED_CTES + """,
listed AS (SELECT DISTINCT work_id, author_id FROM named_slots)
SELECT a.author_id, b.author_id, count(*) AS papers, min(w.year) AS first_year, max(w.year) AS last_year
FROM listed a JOIN listed b ON a.work_id = b.work_id AND a.author_id < b.author_id JOIN works w ON w.work_id = a.work_id
GROUP BY 1, 2
"""

DUPLICATE_WORKS_SQL = CURATED_CTES.replace("WITH unified", "WITH RECURSIVE unified", 1) + """,
alike AS (
  SELECT work_id, regexp_replace(source_id, 'v[0-9]+$', '') AS k, '' AS author_id FROM works WHERE source = 'arxiv'
  UNION ALL
  SELECT DISTINCT w.work_id, regexp_replace(lower(w.title), '[^\\p{L}\\p{Nd}]', '', 'g') AS k, s.author_id
  FROM works w JOIN named_slots s ON s.work_id = w.work_id WHERE k <> ''
),
links AS (SELECT DISTINCT a.work_id AS a, b.work_id AS b FROM alike a JOIN alike b USING (k, author_id) WHERE a.work_id <> b.work_id),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
grouped AS (SELECT a AS work_id, min(b) AS group_id, count(*) AS group_size FROM reached GROUP BY 1)
SELECT g.group_id, g.work_id, g.group_size, w.source, w.title, w.year FROM grouped g JOIN works w USING (work_id)
"""

REFERENCE_SQL = {
    "collaboration_network": COLLABORATION_NETWORK_SQL,
}
