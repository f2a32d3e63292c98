"""Text features for the topic model: tokens, vocabularies and TF-IDF weights.

Word lists (stop, filler, generic) are small, fixed tables.  They are read into
an array literal after a size check, so filtering runs as a native
higher-order function inside each task with no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_WORD_LIST = 100_000


def word_list(word_lists: DataFrame, name: str, limit: int = MAX_WORD_LIST) -> list[str]:
    """The distinct words of one list, checked to be small enough to ship with the plan."""
    rows = (
        word_lists.where(F.col("list_name") == name)
        .select(F.lower("word").alias("w"))
        .where(F.col("w").isNotNull())
        .distinct()
        .limit(limit + 1)
        .collect()
    )
    if len(rows) > limit:
        raise ValueError(f"word list {name!r} is larger than {limit} words")
    return sorted(r["w"] for r in rows)


def words_literal(words: list[str]) -> Column:
    """A short word list as an array that is part of the plan."""
    return F.array(*[F.lit(w) for w in words]).cast("array<string>") if words else F.array().cast("array<string>")


def abstract_tokens(abstract: Column, stop_words: list[str], min_length: int = 3) -> Column:
    """The runs of ASCII letters, digits and underscores, lower-cased, without short and stop words.

    The runs are extracted, which takes Spark a fraction of the time of splitting at what lies between them.
    """
    stop = words_literal(stop_words)
    runs = F.regexp_extract_all(F.lower(abstract), F.lit(f"[A-Za-z0-9_]{{{max(min_length, 1)},}}"), 0)
    return F.filter(runs, lambda t: ~F.array_contains(stop, t))


def tokenize_abstracts(works: DataFrame, stop_words: list[str], min_abstract: int = 100) -> DataFrame:
    """Token lists of abstracts longer than ``min_abstract`` characters; order and repeats kept."""
    return works.where(F.length("abstract") > min_abstract).select(
        "work_id", "year", abstract_tokens(F.col("abstract"), stop_words).alias("tokens")
    )


def bigrams(tokens: Column) -> Column:
    """Adjacent token pairs joined by one space."""
    n = F.size(tokens) - 1
    return F.zip_with(
        F.slice(tokens, 1, F.greatest(n, F.lit(0))),
        F.slice(tokens, 2, F.greatest(n, F.lit(0))),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )


def term_stats(tokens: DataFrame, col: str) -> DataFrame:
    """Per term: document frequency and total occurrences, in one aggregation.

    Each document contributes its distinct terms (tagged as document counts) and
    all its occurrences (tagged as totals) to one partial aggregation by term, so
    there is no (document, term) shuffle.
    """
    distinct = tokens.select(F.explode(F.array_distinct(col)).alias("term"), F.lit(1).alias("d"), F.lit(0).alias("t"))
    every = tokens.select(F.explode(col).alias("term"), F.lit(0).alias("d"), F.lit(1).alias("t"))
    return distinct.unionAll(every).groupBy("term").agg(F.sum("d").alias("df"), F.sum("t").alias("total"))


def _vocabulary(tokens: DataFrame, col: str, size: int, min_df: int, max_df_ratio: float) -> DataFrame:
    docs = tokens.count()
    stats = term_stats(tokens, col)
    eligible = stats.where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df_ratio * docs)))
    order = [F.col("total").desc(), F.col("term").asc()]
    top = eligible.orderBy(*order).limit(size)
    # ``top`` holds at most ``size`` rows, so numbering it in one ordered window is bounded.
    return top.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("term_index"),
        "term",
        F.col("df").cast("bigint"),
        F.col("total").cast("bigint"),
    )


def build_vocabulary(tokens: DataFrame, size: int = 10000, min_df: int = 10, max_df_ratio: float = 0.6) -> DataFrame:
    """Terms within the document-frequency bounds, the ``size`` most frequent kept."""
    return _vocabulary(tokens, "tokens", size, min_df, max_df_ratio)


def bigram_vocabulary(tokens: DataFrame, size: int = 10000, min_df: int = 10, max_df_ratio: float = 0.6) -> DataFrame:
    """Adjacent-pair vocabulary: ``size // 2`` terms, min df ``max(3, min_df // 2)``."""
    pairs = tokens.select("work_id", bigrams(F.col("tokens")).alias("pairs"))
    return _vocabulary(pairs, "pairs", size // 2, max(3, min_df // 2), max_df_ratio)


def tfidf_weights(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``tf * ln((docs + 1) / (df + 1))`` for every vocabulary term in every document.

    The vocabulary is bounded by its ``size`` parameter, so it is broadcast.
    """
    docs = tokens.count()
    tf = tokens.select("work_id", F.explode("tokens").alias("term")).groupBy("work_id", "term").agg(
        F.count(F.lit(1)).alias("tf")
    )
    idf = F.log(F.lit(float(docs + 1)) / (F.col("df") + F.lit(1.0)))
    return tf.join(F.broadcast(vocabulary.select("term", "df")), "term").select(
        "work_id", "term", F.col("tf").cast("bigint"), idf.alias("idf"), (F.col("tf") * idf).alias("tfidf")
    )


def topic_count(docs: int, k: int = 20) -> int:
    """The number of topics: ``k``, or ``max(5, docs // 20)`` when there are fewer than ``10 k`` documents."""
    return max(5, docs // 20) if docs < 10 * k else k


__all__ = [
    "word_list", "words_literal", "term_stats", "abstract_tokens", "tokenize_abstracts", "bigrams", "build_vocabulary",
    "bigram_vocabulary", "tfidf_weights", "topic_count",
]
