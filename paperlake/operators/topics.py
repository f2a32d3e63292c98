"""The topic model and the queries over topic assignments.

Topics are fitted by latent Dirichlet allocation (expectation maximisation) on
TF-IDF weights over a fixed vocabulary.  The driver only holds the vocabulary,
bounded by its ``size`` parameter, and each topic's weight of its terms.  The
documents stay on the executors in blocks, which a round reads once: it deals
their weights to the topics and sums these up per term, so a round moves no
more than the topics themselves, however many documents there are.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperlake.functions import topic_mixtures
from paperlake.operators.text import topic_count
from paperlake.operators.topk import top_k_per_group
from paperlake.session import shared_dir

MAX_VOCABULARY = 1_000_000
#: Rounds after which the blocks are checkpointed, which cuts their lineage.
CHECKPOINT_ROUNDS = 20


@dataclass
class TopicModel:
    vocabulary: list[str]
    #: Weight of each vocabulary term for being rare, ``ln((docs + 1) / (df + 1))``.
    idf: np.ndarray
    #: Each topic's distribution over the vocabulary, topics by terms.
    shares: np.ndarray

    @property
    def k(self) -> int:
        return len(self.shares)


def fit_model(tokens: DataFrame, vocabulary: DataFrame, k: int = 20, max_iter: int = 50, seed: int = 42) -> TopicModel:
    """Fit LDA (EM) on TF-IDF weights; fewer topics for small corpora (see ``topic_count``).

    The start depends on ``seed`` and the works' ids only, not on how the works are partitioned.
    """
    rows = vocabulary.orderBy("term_index").select("term", "df").limit(MAX_VOCABULARY + 1).collect()
    if len(rows) > MAX_VOCABULARY:
        raise ValueError("vocabulary too large for the topic model")
    docs = tokens.count()
    k, terms = topic_count(docs, k), [r["term"] for r in rows]
    idf = np.log((docs + 1) / (np.array([r["df"] for r in rows], float) + 1))
    return TopicModel(terms, idf, _fit(tokens, terms, idf, k, max_iter, seed))


def _fit(tokens: DataFrame, terms: list[str], idf: np.ndarray, k: int, rounds: int, seed: int) -> np.ndarray:
    context, n_terms = tokens.sparkSession.sparkContext, len(terms)
    entries = topic_mixtures.term_weights(terms, idf)("tokens")
    texts = tokens.select(F.xxhash64("work_id", F.lit(seed)).alias("key"), entries.alias("entries"))
    pack, improve = topic_mixtures.pack, topic_mixtures.improve
    packed = texts.mapInArrow(lambda batches: pack(batches, k, n_terms), "block binary")
    blocks = packed.rdd.map(lambda row: pickle.loads(row["block"])).persist(StorageLevel.MEMORY_AND_DISK)

    def counted(blocks) -> np.ndarray:
        sums = blocks.filter(lambda block: isinstance(block, np.ndarray))
        return sums.treeAggregate(np.zeros((k, n_terms)), lambda a, b: a + b, lambda a, b: a + b)

    counts = counted(blocks)
    for done in range(1, rounds + 1):
        shares = context.broadcast(topic_mixtures.term_shares(counts))
        better = blocks.mapPartitions(lambda part, shares=shares: improve(part, shares.value)).persist(StorageLevel.MEMORY_AND_DISK)
        if done % CHECKPOINT_ROUNDS == 0:
            shared_dir(tokens.sparkSession)
            better.checkpoint()
        counts = counted(better)
        blocks.unpersist()
        blocks = better
    blocks.unpersist()
    return topic_mixtures.term_shares(counts)


def save_model(tm: TopicModel, spark: SparkSession, path: str) -> None:
    """Write the model as a table with a row per vocabulary term."""
    rows = [(i, term, float(tm.idf[i]), tm.shares[:, i].tolist()) for i, term in enumerate(tm.vocabulary)]
    spark.createDataFrame(rows, "term_index int, term string, idf double, shares array<double>").write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> TopicModel:
    rows = spark.read.parquet(path).orderBy("term_index").collect()
    return TopicModel([r["term"] for r in rows], np.array([r["idf"] for r in rows]), np.array([r["shares"] for r in rows]).T)


def topic_terms(tm: TopicModel, top_n: int = 15) -> DataFrame:
    """One row per topic and rank with the term and its weight (the fit_topics table)."""
    best = np.argsort(-tm.shares, axis=1, kind="stable")[:, :top_n]
    rows = [
        (topic, rank, tm.vocabulary[term], float(tm.shares[topic, term]))
        for topic, terms in enumerate(best) for rank, term in enumerate(terms)
    ]
    return SparkSession.active().createDataFrame(rows, "topic_id int, rank int, term string, weight double")


def assign_topics(tm: TopicModel, tokens: DataFrame) -> DataFrame:
    """Each tokenized work's most probable topic (lowest index on ties) and its probability.

    A work with no vocabulary term has a flat mixture: topic 0 with score ``1 / k``.
    """
    entries = topic_mixtures.term_weights(tm.vocabulary, tm.idf)("tokens")
    mixed = tokens.select("work_id", "year", topic_mixtures.topic_mixture(tm.shares)(entries).alias("p"))
    best = F.array_max("p")
    return mixed.select(
        "work_id",
        "year",
        (F.array_position("p", best) - 1).cast("int").alias("topic_id"),
        F.greatest(best, F.lit(1.0 / tm.k)).alias("topic_score"),
    )


def label_topics(terms: DataFrame, filler_words: list[str], min_length: int = 4, fallback: int = 3) -> DataFrame:
    """The topics table: filtered (term, weight) lists in rank order and a one-word label.

    Terms that are filler words or have ``min_length - 1`` characters or fewer are
    dropped; a topic left with nothing keeps its first ``fallback`` terms.
    """
    filler = F.array(*[F.lit(w) for w in filler_words]).cast("array<string>") if filler_words else F.array().cast(
        "array<string>"
    )
    per_topic = terms.groupBy("topic_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "term", "weight"))).alias("all")
    )
    kept = F.filter(
        "all", lambda t: (F.length(t["term"]) >= min_length) & ~F.array_contains(filler, F.lower(t["term"]))
    )
    chosen = F.when(F.size(kept) > 0, kept).otherwise(F.slice("all", 1, fallback))
    top = F.transform(chosen, lambda t: F.struct(t["term"].alias("term"), t["weight"].alias("weight")))
    first = F.try_element_at("top_terms", F.lit(1))["term"]
    label = F.when(
        F.size("top_terms") > 0,
        F.concat(F.upper(F.substring(first, 1, 1)), F.lower(F.substring(first, 2, 1 << 30))),
    ).otherwise(F.lit("Unknown Topic"))
    return per_topic.select("topic_id", top.alias("top_terms")).select("topic_id", "top_terms", label.alias("label"))


def _topic_counts(work_topics: DataFrame) -> DataFrame:
    return work_topics.groupBy("topic_id").agg(F.count(F.lit(1)).alias("paper_count"))


def list_topics(topics: DataFrame, work_topics: DataFrame, topic_id: int | None = None) -> DataFrame:
    """All topics, or one, with label, weighted terms and the number of works assigned."""
    t = topics if topic_id is None else topics.where(F.col("topic_id") == topic_id)
    return t.join(_topic_counts(work_topics), "topic_id", "left").select(
        "topic_id", "label", "top_terms", F.coalesce("paper_count", F.lit(0)).cast("bigint").alias("paper_count")
    )


def _check_page(page: int, page_size: int) -> None:
    if page < 1 or not 1 <= page_size <= 100:
        raise ValueError("page must be >= 1 and page_size within 1..100")


def topic_papers(works: DataFrame, work_topics: DataFrame, topic_id: int, page: int = 1, page_size: int = 20) -> DataFrame:
    """One page of a topic's works by score descending, then work id."""
    _check_page(page, page_size)
    order = [F.col("topic_score").desc(), F.col("work_id").asc()]
    last = page * page_size
    top = (
        work_topics.where(F.col("topic_id") == topic_id)
        .select("work_id", "topic_score")
        .orderBy(*order)
        .limit(last)
    )
    # At most page * page_size rows remain, so a single ordered window numbers them.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return (
        ranked.where(F.col("rank") > last - page_size)
        .join(works.select("work_id", "title", "year", "primary_field"), "work_id", "left")
        .select(F.col("rank").cast("bigint"), "work_id", "title", "year", "primary_field", "topic_score")
    )


def topic_authors(
    authors: DataFrame, work_authors: DataFrame, work_topics: DataFrame, topic_id: int, limit: int = 20
) -> DataFrame:
    """Authors with the most author slots on the topic's works."""
    on_topic = work_topics.where(F.col("topic_id") == topic_id).select("work_id")
    counts = work_authors.join(on_topic, "work_id", "left_semi").groupBy("author_id").agg(
        F.count(F.lit(1)).alias("paper_count")
    )
    return (
        counts.orderBy(F.col("paper_count").desc(), F.col("author_id").asc())
        .limit(limit)
        .join(authors, "author_id", "left")
        .select("author_id", "name", "affiliation", F.col("paper_count").cast("bigint"))
    )


def topic_year_histogram(works: DataFrame, work_topics: DataFrame, topic_id: int) -> DataFrame:
    """Works of the topic per non-null publication year, newest first."""
    on_topic = work_topics.where(F.col("topic_id") == topic_id).select("work_id")
    return (
        works.join(on_topic, "work_id", "left_semi")
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).cast("bigint").alias("paper_count"))
        .orderBy(F.col("year").desc())
    )


def topic_details(
    topics: DataFrame,
    works: DataFrame,
    work_topics: DataFrame,
    authors: DataFrame,
    work_authors: DataFrame,
    topic_id: int | None = None,
    limit: int = 20,
    top_authors: int = 10,
) -> DataFrame:
    """Per topic: label, terms, paper count, its top papers and its top authors, nested.

    Both per-topic top-k lists use a literal limit, so Spark cuts each topic's
    rows map-side before the shuffle; only ``limit`` rows per topic are gathered.
    """
    wt = work_topics if topic_id is None else work_topics.where(F.col("topic_id") == topic_id)
    base = list_topics(topics, wt, topic_id)
    papers = top_k_per_group(
        wt.select("work_id", "topic_id", "topic_score"),
        ["topic_id"],
        [F.col("topic_score").desc(), F.col("work_id").asc()],
        limit,
        rank_col="r",
    ).join(works.select("work_id", "title", "year"), "work_id", "left")
    paper_lists = papers.groupBy("topic_id").agg(
        F.array_sort(F.collect_list(F.struct("r", "work_id", "title", "year", "topic_score"))).alias("p")
    ).select(
        "topic_id",
        F.transform("p", lambda x: F.struct(
            x["work_id"].alias("work_id"), x["title"].alias("title"), x["year"].alias("year"),
            x["topic_score"].alias("topic_score"))).alias("papers"),
    )
    slots = work_authors.join(wt.select("work_id", "topic_id"), "work_id").groupBy("topic_id", "author_id").agg(
        F.count(F.lit(1)).alias("paper_count")
    )
    best = top_k_per_group(
        slots, ["topic_id"], [F.col("paper_count").desc(), F.col("author_id").asc()], top_authors, rank_col="r"
    ).join(authors.select("author_id", "name"), "author_id", "left")
    author_lists = best.groupBy("topic_id").agg(
        F.array_sort(F.collect_list(F.struct("r", "author_id", "name", "paper_count"))).alias("a")
    ).select(
        "topic_id",
        F.transform("a", lambda x: F.struct(
            x["author_id"].alias("author_id"), x["name"].alias("name"),
            x["paper_count"].cast("bigint").alias("paper_count"))).alias("authors"),
    )
    empty_papers = F.array().cast("array<struct<work_id:string,title:string,year:int,topic_score:double>>")
    empty_authors = F.array().cast("array<struct<author_id:string,name:string,paper_count:bigint>>")
    return (
        base.join(paper_lists, "topic_id", "left")
        .join(author_lists, "topic_id", "left")
        .select(
            "topic_id", "label", "top_terms", "paper_count",
            F.coalesce("papers", empty_papers).alias("papers"),
            F.coalesce("authors", empty_authors).alias("authors"),
        )
    )
