"""The analytics job: curated tables to topics, work topics, metrics, trends and marts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.operators import graph, rankings, stats, text, topics, trends
from paperlake.session import stored


@dataclass
class TopicParams:
    k: int = 20
    max_iter: int = 50
    vocab_size: int = 10000
    min_df: int = 10
    max_df_ratio: float = 0.6
    seed: int = 42


@dataclass
class TopicOutputs:
    tokens: DataFrame
    vocabulary: DataFrame
    model: topics.TopicModel
    terms: DataFrame
    topics: DataFrame
    work_topics: DataFrame


def topic_outputs(works: DataFrame, word_lists: DataFrame, params: TopicParams = TopicParams()) -> TopicOutputs:
    """Tokens, vocabulary, fitted model, topic terms, the topics table and work topics.

    Tokens and the vocabulary are stored because the vocabulary, the model and the
    assignment all read them; assignments are computed once from the fitted model.
    """
    stop = text.word_list(word_lists, "stop")
    filler = text.word_list(word_lists, "filler")
    tokens = stored(text.tokenize_abstracts(works, stop))
    vocabulary = stored(text.build_vocabulary(tokens, params.vocab_size, params.min_df, params.max_df_ratio))
    model = topics.fit_model(tokens, vocabulary, params.k, params.max_iter, params.seed)
    terms = stored(topics.topic_terms(model))
    labelled = stored(topics.label_topics(terms, filler))
    assigned = stored(topics.assign_topics(model, tokens))
    return TopicOutputs(tokens, vocabulary, model, terms, labelled, assigned)


@dataclass
class AnalyticsSwitches:
    topics: bool = True
    graph: bool = True
    trends: bool = True


def run_analytics(
    spark: SparkSession,
    curated: dict[str, DataFrame],
    word_lists: DataFrame,
    out_root: str,
    switches: AnalyticsSwitches = AnalyticsSwitches(),
    params: TopicParams = TopicParams(),
) -> DataFrame:
    """Compute and write the model tables and marts under ``out_root``.

    Returns one row per written table with its row count, read back from the
    written files.  Trends need topics; with topics off they are skipped.
    """
    works, authors, work_authors = curated["works"], curated["authors"], curated["work_authors"]
    written: list[str] = []

    def write(name: str, df: DataFrame, partition_by: str | None = None) -> None:
        w = df.write.mode("overwrite").option("compression", "snappy")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(f"{out_root}/{name}")
        written.append(name)

    if switches.topics:
        t = topic_outputs(works, word_lists, params)
        write("topics", t.topics)
        write("work_topics", t.work_topics)
        if switches.trends:
            tr = trends.topic_trends(spark.read.parquet(f"{out_root}/work_topics"), spark.read.parquet(f"{out_root}/topics"))
            write("topic_trends", tr)
            tr = spark.read.parquet(f"{out_root}/topic_trends")
            generic = text.word_list(word_lists, "generic")
            write("emerging_topics", trends.emerging_topics(tr, trends.topic_growth(tr), generic))
    if switches.graph:
        edges = graph.valid_edges(curated["citations"], works)
        write("metrics", graph.work_metrics(works, edges))
        metrics = spark.read.parquet(f"{out_root}/metrics")
        write("top_papers", rankings.top_papers(works, metrics, limit=1000))
        write("top_authors", rankings.top_authors(authors, work_authors, metrics, limit=500))
        write("overall_stats", stats.overall_stats(works, metrics))
    write("yearly_stats", stats.yearly_stats(works, include_null_year=True))
    write("field_stats", stats.field_year_stats(works))
    parts = [
        spark.read.parquet(f"{out_root}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.col("rows").cast("bigint")
        )
        for name in written
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
