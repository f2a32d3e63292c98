"""Reference SQL (DuckDB dialect) for the text features of the topic model."""

from paperlake.operators.etl_reference import CURATED_CTES

TOKENS_CTES = CURATED_CTES + """,
stop AS (SELECT coalesce(list(DISTINCT lower(word)), []) AS words FROM word_lists WHERE list_name = 'stop'),
tokens AS (
  SELECT work_id, year,
         list_filter(string_split_regex(lower(abstract), '[^A-Za-z0-9_]+'),
                     lambda t: length(t) >= 3 AND NOT list_contains(stop.words, t)) AS tokens
  FROM works, stop WHERE length(abstract) > 100
),
docs AS (SELECT count(*) AS n FROM tokens),
term_stats AS (
  SELECT term, count(DISTINCT work_id) AS df, count(*) AS total
  FROM (SELECT work_id, unnest(tokens) AS term FROM tokens) GROUP BY term
),
vocabulary AS (
  SELECT (row_number() OVER (ORDER BY total DESC, term) - 1)::INT AS term_index, term, df::BIGINT AS df,
         total::BIGINT AS total
  FROM term_stats, docs WHERE df >= 10 AND df <= 0.6 * n
  ORDER BY total DESC, term LIMIT 10000
)
"""

TOKENIZE_ABSTRACTS_SQL = TOKENS_CTES + "SELECT * FROM tokens"

BUILD_VOCABULARY_SQL = TOKENS_CTES + "SELECT * FROM vocabulary"

BIGRAM_VOCABULARY_SQL = TOKENS_CTES + """,
pairs AS (
  SELECT work_id, list_transform(generate_series(1, len(tokens) - 1), lambda i: tokens[i] || ' ' || tokens[i + 1]) AS p
  FROM tokens WHERE len(tokens) >= 2
),
pair_stats AS (
  SELECT term, count(DISTINCT work_id) AS df, count(*) AS total
  FROM (SELECT work_id, unnest(p) AS term FROM pairs) GROUP BY term
)
SELECT (row_number() OVER (ORDER BY total DESC, term) - 1)::INT AS term_index, term, df::BIGINT AS df,
       total::BIGINT AS total
FROM pair_stats, docs WHERE df >= 5 AND df <= 0.6 * n
ORDER BY total DESC, term LIMIT 5000
"""

TFIDF_WEIGHTS_SQL = TOKENS_CTES + """
SELECT t.work_id, t.term, count(*)::BIGINT AS tf, ln((any_value(d.n) + 1.0) / (any_value(v.df) + 1.0)) AS idf,
       count(*) * ln((any_value(d.n) + 1.0) / (any_value(v.df) + 1.0)) AS tfidf
FROM (SELECT work_id, unnest(tokens) AS term FROM tokens) t JOIN vocabulary v ON v.term = t.term, docs d
GROUP BY t.work_id, t.term
"""

REFERENCE_SQL = {
    "tokenize_abstracts": TOKENIZE_ABSTRACTS_SQL,
    "build_vocabulary": BUILD_VOCABULARY_SQL,
    "bigram_vocabulary": BIGRAM_VOCABULARY_SQL,
    "tfidf_weights": TFIDF_WEIGHTS_SQL,
}
