"""How well the top terms of topics belong together.

A topic is coherent if its terms occur close together in the abstracts. Closeness is counted over all
runs of a few consecutive tokens (windows) and scored by normalised pointwise mutual information.

The windows are never built. A window belongs to the last place in it that holds the one term and the
last place that holds the other; the windows that belong to a pair of places start within a range that
follows from these places and the next ones of the same terms. Each abstract so gives a few counts for
pairs of places less than a window apart, and only sums per pair of terms are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def shared_windows(tokens: DataFrame, terms: list[str], window: int = 10) -> DataFrame:
    """In how many windows each two terms occur together: columns ``a``, ``b`` (a <= b) and ``windows``.

    Rows with ``a = b`` count the windows that hold the term. ``tokens`` needs an array column of that
    name. A list shorter than the window is one window, an empty or null one none. Pairs that share no
    window have no row.
    """
    vocabulary = F.array(*[F.lit(t) for t in terms]).cast("array<string>")
    last_start = F.greatest(F.size("tokens") - window, F.lit(0))
    places = F.filter(
        F.transform("tokens", lambda term, at: F.struct(at.alias("at"), term.alias("term"))),
        lambda place: F.array_contains(F.col("_own"), place["term"]),
    )

    def until(place: Column, index: Column, all_places: Column) -> Column:
        """The last window start before the term's next place comes into the window."""
        later = F.filter(F.slice(all_places, index + 2, F.lit(window)), lambda x: x["term"] == place["term"])
        following = F.try_element_at(later, F.lit(1))["at"]
        return F.least(last_start, F.coalesce(following - window, last_start))

    marked = _with(places, lambda all_places: F.transform(all_places, lambda place, index: F.struct(
        place["at"].alias("at"), place["term"].alias("term"), until(place, index, all_places).alias("until"),
    )))
    shared = _with(marked, lambda all_places: F.flatten(F.transform(all_places, lambda x, index: F.transform(
        F.slice(all_places, F.greatest(index + 2 - window, F.lit(1)), F.least(index + 1, F.lit(window))),
        lambda y: F.struct(
            F.least(x["term"], y["term"]).alias("a"), F.greatest(x["term"], y["term"]).alias("b"),
            (F.least(y["at"], x["until"], y["until"]) - F.greatest(x["at"] - window + 1, F.lit(0)) + 1).alias("windows"),
        ),
    ))))
    # A generator keeps the terms of each list from being looked up again for every token.
    own = tokens.select("tokens", F.explode(F.array(F.array_intersect("tokens", vocabulary))).alias("_own")).where(F.size("_own") > 0)
    pairs = own.select(F.inline(F.filter(shared, lambda pair: pair["windows"] > 0)))
    return pairs.groupBy("a", "b").agg(F.sum("windows").alias("windows"))


def topic_coherence(tokens: DataFrame, topic_terms: DataFrame, window: int = 10) -> DataFrame:
    """One row per topic: ``topic_id``, its ``terms`` in rank order and their ``coherence`` from -1 to 1.

    ``topic_terms`` needs ``topic_id``, ``rank`` and ``term``; it holds a few terms for each topic of a
    model, so the driver reads them. Coherence is the mean score of all pairs of different terms: -1 for
    terms that never share a window, 1 for terms that share every window, 0 for unrelated ones. It is null
    with fewer than two terms.
    """
    topics = topic_terms.groupBy("topic_id").agg(F.array_sort(F.collect_list(F.struct("rank", "term")))["term"].alias("terms"))
    vocabulary = sorted(r.term for r in topic_terms.select("term").where("term is not null").distinct().collect())
    counts = shared_windows(tokens, vocabulary, window)
    length = F.size("tokens")
    total = tokens.select(F.sum(F.when(length > 0, F.greatest(length - window + 1, F.lit(1)))).alias("n")).first()["n"] or 0

    distinct = topics.select("topic_id", F.array_sort(F.array_distinct("terms")).alias("own"))
    pairs = distinct.select("topic_id", F.inline(F.flatten(F.transform("own", lambda a, index: F.transform(
        F.slice("own", index + 2, F.size("own")), lambda b: F.struct(a.alias("a"), b.alias("b")),
    )))))
    single = counts.where("a = b")
    share = lambda column: F.col(column) / F.lit(float(max(total, 1)))
    scored = (
        pairs.join(counts, ["a", "b"], "left")
        .join(single.select("a", F.col("windows").alias("with_a")), "a", "left")
        .join(single.select("b", F.col("windows").alias("with_b")), "b", "left")
        .withColumn("score", F.when(F.col("windows").isNull(), -1.0).when(F.col("windows") == total, 1.0).otherwise(
            F.log(share("windows") / (share("with_a") * share("with_b"))) / -F.log(share("windows"))
        ))
    )
    return topics.join(scored.groupBy("topic_id").agg(F.avg("score").alias("coherence")), "topic_id", "left").select(
        F.col("topic_id").cast("int"), "terms", "coherence"
    )
