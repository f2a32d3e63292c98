"""Mixing sources to target weights along a curriculum.

Each source has a weight that moves linearly over the training run. The integral of its schedule
gives the tokens that the source supplies in total, and the schedule's inverse says when each of
its documents is due. Documents are then sorted by that position.

Running sums within a source are made in two steps, over buckets of a hash of the id and inside
each bucket, so a source with a third of all rows is spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 10
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def ranked_sources(docs: DataFrame) -> DataFrame:
    """The sources by code point, null last, with their ranks from 0: one row per source."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return docs.select(F.col("source").cast("string")).distinct().select("source", (F.row_number().over(order) - 1).alias("rank"))


def source_targets(sizes: DataFrame, schedules: DataFrame, most_repeats: float) -> DataFrame:
    """Words each source supplies: shares of all words by mean weight, none above ``most_repeats`` times its size.

    The excess of capped sources is shared again by weight. With sources ordered by how soon they
    fill up, the common level of the others is the largest level that any prefix of capped sources
    implies, so one running sum over the table of sources finds it.
    """
    known = sizes.join(schedules.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s")
    weight = (F.coalesce("from_weight", F.lit(0.0)) + F.coalesce("to_weight", F.lit(0.0))) / 2
    cap = F.col("source_size") * F.lit(float(most_repeats))
    weighed = known.withColumn("_weight", weight).withColumn("_cap", F.when(F.col("_weight") > 0, cap).otherwise(0.0))
    fill = Window.orderBy(F.when(F.col("_weight") > 0, F.col("_cap") / F.col("_weight")).otherwise(0.0), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("_level", F.when(F.col("_weight") > 0, level))
    target = F.least("_cap", F.coalesce(F.max("_level").over(everything), F.lit(0.0)) * F.col("_weight"))
    return levels.select("source", "source_size", target.alias("target"), "from_weight", "to_weight")


def mix_sources(docs: DataFrame, schedules: DataFrame, most_repeats: float = 3) -> DataFrame:
    """The documents of a mix, sorted by the position of their first use; the columns are those of ``place_documents``."""
    return place_documents(docs, schedules, most_repeats).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def place_documents(docs: DataFrame, schedules: DataFrame, most_repeats: float = 3, carry: bool = False) -> DataFrame:
    """When and how often each document is used: one row per document, in no order.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; ``schedules`` has one row per source with its
    weight at the start and at the end of training (``source``, ``from_weight``, ``to_weight``).
    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words its source supplies),
    ``taken`` (words used, repeats counted) and ``positions``, each use's place in the run from 0 to
    1. With ``carry``, the column ``document`` holds the whole input row.

    Null sources are a source of their own. Sources without a schedule, or with weight 0, are not
    used: target 0, no positions. Null and empty texts have size 0; they may hold positions but take
    nothing. Repeated rows are separate documents. Reruns give the same result. An empty table
    gives no rows.
    """
    order = F.xxhash64(F.col("doc_id").cast("long"), F.lit(2))
    sized = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count(F.col("text")).alias("size"), order.alias("_order"),
        F.shiftright(order, 64 - BUCKET_BITS).alias("_bucket"), *([F.struct("*").alias("document")] if carry else []),
    )
    buckets = sized.groupBy("source", "_bucket").agg(F.sum("size").alias("_in_bucket"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("_in_bucket").alias("source_size")), schedules, most_repeats)
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        buckets.withColumn("_offset", F.coalesce(F.sum("_in_bucket").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
        .select(F.col("source").alias("_s"), F.col("_bucket").alias("_b"), "_offset", "source_size", "target", "from_weight", "to_weight")
    )
    inside = Window.partitionBy("source", "_bucket").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.withColumn("_start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(offsets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_bucket") == F.col("_b")))
        .withColumn("_start", F.col("_start") + F.col("_offset"))
    )
    repeats = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(repeats)
    last = F.col("_start") + F.col("size") / 2 < (repeats - whole) * F.col("source_size")
    uses = (whole + last.cast("long")).cast("int")

    def due(use: Column) -> Column:
        """Invert the integral of the source's schedule at the words supplied before this use."""
        start, end = F.col("from_weight"), F.col("to_weight")
        supplied = F.least((F.col("_start") + use * F.col("source_size")) / F.col("target"), F.lit(1.0)) * (start + end) / 2
        root = F.sqrt(F.greatest(start * start + 2 * (end - start) * supplied, F.lit(0.0)))
        return F.when(supplied > 0, 2 * supplied / (start + root)).otherwise(0.0)

    used = placed.withColumn("_uses", uses)
    positions = F.transform(F.sequence(F.lit(0), F.col("_uses") - 1), due)
    return (
        used.withColumn("positions", F.when(F.col("_uses") > 0, positions).otherwise(F.array().cast("array<double>")))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("_uses")).alias("taken"), "positions", *(["document"] if carry else []))
    )
