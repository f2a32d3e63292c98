"""Prepares a document corpus for training: filters, deduplicates, decontaminates and mixes it.

Every stage takes the session, the documents that the stage before left, and the folder of the
other tables. All but the last return the columns of ``documents``; the last returns one row for
each use of a document, in training order.

Rows are told apart by ``doc_id`` and text together, so null ids and ids that stand for several
texts lose no text of their own. Rows equal in both are one document. Columns that the stages don't
know pass through, whatever their names. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.llm.contamination import contaminated
from paperlake.llm.exact_duplicates import exact_duplicates
from paperlake.llm.mixing import place_documents
from paperlake.llm.near_duplicates import near_duplicates
from paperlake.llm.queries import curriculum, held_out, table
from paperlake.llm.toxicity import toxic_spans
from paperlake.session import scratch_path, stored

#: Keys of rejected documents that every executor may hold; beyond it, documents are shuffled to them.
BROADCAST_ROWS = 2_000_000


def row_key(text_sha256: Column | None = None) -> Column:
    """A number for each ``doc_id`` and text; null texts count as empty."""
    digest = F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256) if text_sha256 is None else text_sha256
    return F.xxhash64(F.col("doc_id").cast("long"), digest)


def keyed(docs: DataFrame) -> DataFrame:
    """The texts, with their ``row_key`` in place of the id."""
    return docs.select(row_key().alias("doc_id"), "text")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ``row_key`` is not among the ``doc_id`` of ``rejected``."""
    key = free_name("row", docs.columns)
    keys = stored(rejected.select(F.col("doc_id").alias(key)).distinct())
    return docs.join(F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys, row_key() == F.col(key), "left_anti")


def one_of_each(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The ``kept`` documents of ``found``, which has the ``row_key`` of each row as ``doc_id``; of rows that share one, a single row."""
    found = stored(found.select("doc_id", "kept"))
    left = without(docs, found.where("not kept"))
    repeated = stored(found.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return left
    key = free_name("row", docs.columns)
    again = left.withColumn(key, row_key()).join(repeated.withColumnRenamed("doc_id", key), key, "left_semi").dropDuplicates([key])
    return without(left, repeated).unionByName(again.select(docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not.

    Null and empty texts stay. Rows without an id are judged like all others, but teach nothing.
    """
    labels = table(spark, sf_dir, "labels")
    return without(docs, toxic_spans(docs, labels, trainable=~held_out(), name=row_key()).where("score >= 0.5"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts: that with the largest id, or any if none has one.

    Null and empty texts are one group. Of repeated rows one stays.
    """
    return one_of_each(docs, exact_duplicates(docs).select(row_key(F.col("text_sha256")).alias("doc_id"), "kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; which one follows from a hash, so reruns agree.

    Texts without words are similar to nothing and stay. Of repeated rows one stays.
    """
    return one_of_each(docs, near_duplicates(keyed(docs)))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts, and repeated clean rows, stay."""
    return without(docs, contaminated(keyed(docs), table(spark, sf_dir, "benchmark")))


def free_name(name: str, taken: list[str]) -> str:
    """``name``, with as many underscores as it takes to differ from the ``taken`` ones in any case."""
    while name.lower() in {t.lower() for t in taken}:
        name += "_"
    return name


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in training order, each as often as its source's weight asks for.

    Adds the number of the ``use`` and its ``position``; columns of these names keep theirs, and the new ones get an underscore.
    Repeated rows are placed one by one, null sources are one source, and texts without words are placed but count for nothing.
    """
    use, position = (free_name(name, docs.columns) for name in ("use", "position"))
    uses = place_documents(docs, curriculum(docs), carry=True).select("document", F.posexplode("positions").alias(use, position))
    return uses.select("document.*", use, position).orderBy(position, "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet below the shared folder before the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    # Files are read back in another order than they were written in.
    return docs.orderBy(docs.columns[-1], "doc_id")
