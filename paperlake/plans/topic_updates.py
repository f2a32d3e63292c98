"""Topics for newly landed works from a saved model, which is fitted once.

A store is a folder with the fitted model (vocabulary, document frequencies and topics), the topics table
and the topics of all works. Later runs load the model, score the new works and replace their rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.operators import text, topics
from paperlake.plans.analytics_job import TopicParams, topic_outputs
from paperlake.session import stored
from paperlake.sources.bucketed import read_bucketed, update_bucketed
from paperlake.sources.raw_zone import path_exists


def is_saved(spark: SparkSession, store: str) -> bool:
    """Whether the store holds a whole model; its topics table is written last."""
    return path_exists(spark, f"{store}/topic_model/_SUCCESS") and path_exists(spark, f"{store}/topics/_SUCCESS")


def fit_and_save(works: DataFrame, word_lists: DataFrame, store: str, params: TopicParams = TopicParams()) -> None:
    """Fit the topic model on ``works`` and save it with their topics."""
    fitted = topic_outputs(works, word_lists, params)
    topics.save_model(fitted.model, works.sparkSession, f"{store}/topic_model")
    update_bucketed(fitted.work_topics, f"{store}/work_topics", "work_id")
    fitted.topics.write.mode("overwrite").parquet(f"{store}/topics")


def changed_works(earlier: DataFrame, works: DataFrame) -> DataFrame:
    """The works that ``earlier`` lacks or has with another abstract."""
    known = earlier.select(F.col("work_id").alias("_id"), F.col("abstract").alias("_abstract"))
    return works.join(known, (F.col("work_id") == F.col("_id")) & F.col("abstract").eqNullSafe(F.col("_abstract")), "left_anti")


def assign_new_works(earlier: DataFrame, works: DataFrame, word_lists: DataFrame, store: str, params: TopicParams = TopicParams()) -> DataFrame:
    """Topics of the works that are new or changed since ``earlier``, by the model in ``store``.

    A store without a model gets one fitted on ``earlier``. Returns ``work_id``, ``year``, ``topic_id``,
    ``label`` and ``topic_score`` of each new work whose abstract is long enough for topics, and puts these
    rows into the store's topics of works. Words outside the model's vocabulary don't count. A second run
    fits nothing and changes nothing.
    """
    spark = works.sparkSession
    if not is_saved(spark, store):
        fit_and_save(earlier, word_lists, store, params)
    model = topics.load_model(spark, f"{store}/topic_model")
    table = spark.read.parquet(f"{store}/topics")
    tokens = text.tokenize_abstracts(changed_works(earlier, works), text.word_list(word_lists, "stop"))
    assigned = stored(topics.assign_topics(model, tokens))
    update_bucketed(assigned, f"{store}/work_topics", "work_id")
    return assigned.join(F.broadcast(table.select("topic_id", "label")), "topic_id", "left").select("work_id", "year", "topic_id", "label", "topic_score")


def read_work_topics(spark: SparkSession, store: str) -> DataFrame:
    """The topics of all works that the store knows."""
    return read_bucketed(spark, f"{store}/work_topics")
