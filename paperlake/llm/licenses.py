"""Licence notices in documents: MinHash shingles of templates looked up in overlapping windows, then exact containment.

Words that occur in no template cannot take part in a match, so windows keep the templates'
shingles only. Few shingles of a corpus are among them, so all later steps are small. A short notice
is found however many shingles of other templates stand beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 2
#: MinHash shingles of a template. A window that holds 80% of the template has none of them with a chance of
#: 0.2**9, one in two million.
SAMPLES = 9


def shingles(text: Column) -> Column:
    """Hashes of the ``SHINGLE``-word sequences of a text, in order; words are runs of letters and digits in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+", -1), lambda w: w != "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.filter(F.zip_with(hashed, F.slice(hashed, 2, 1 << 30), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))), lambda s: s.isNotNull())


def scan_licenses(docs: DataFrame, templates: DataFrame, share: float = 0.8) -> DataFrame:
    """Licence notices found in documents: ``doc_id``, ``license``, ``word`` (the number of words before it) and ``containment``.

    ``docs`` needs ``doc_id`` and ``text``, ``templates`` needs ``license`` and ``text``. A notice is found
    where a window holds at least ``share`` of a template's distinct shingles; a match
    that lies inside the words of a fuller one is dropped, and each document names a licence once.

    Windows are twice as long as the longest template and overlap by half. Null and empty texts hold
    nothing; templates of one word are left out. Repeated documents count once. A null doc_id is
    reported as such, for all such rows together. Empty tables give no rows.
    """
    known = templates.select("license", F.explode(F.array_distinct(shingles(F.col("text").cast("string")))).alias("shingle"))
    sizes = known.groupBy("license").agg(F.count("*").alias("_size"), F.array_distinct(F.array(*(F.min_by("shingle", F.xxhash64("shingle", F.lit(k))) for k in range(SAMPLES)))).alias("_samples"))
    longest = templates.agg(F.max(F.size(shingles(F.col("text").cast("string"))))).first()[0]
    step = max(longest or 1, 1)
    at = docs.select(F.col("doc_id").cast("long"), F.posexplode(shingles(F.col("text").cast("string"))).alias("at", "shingle"))
    held = (
        at.join(known.select("shingle").distinct(), "shingle", "left_semi")
        .withColumn("window", F.explode(F.array(F.floor(F.col("at") / step), F.floor(F.col("at") / step) - 1)))
        .select("doc_id", "window", "at", "shingle")
    )
    windows = held.groupBy("doc_id", "window").agg(F.collect_set(F.struct("at", "shingle")).alias("_held"))
    looked_up = windows.select("doc_id", "window", "_held", F.explode(F.array_distinct("_held.shingle")).alias("shingle"))
    retrieved = looked_up.join(sizes.select("license", "_size", F.explode("_samples").alias("shingle")), "shingle")
    candidates = retrieved.groupBy("doc_id", "window", "license").agg(F.first("_held").alias("_held"), F.first("_size").alias("_size"))
    sets = known.groupBy("license").agg(F.collect_set("shingle").alias("_template"))
    # Shingles count together within a stretch as long as the template may be with its missing words replaced.
    own = F.array_sort(F.filter("_held", lambda h: F.array_contains("_template", h["shingle"])))
    near = lambda start: F.filter("_own", lambda h: (h["at"] >= start["at"]) & (h["at"] < start["at"] + F.col("_size") / F.lit(share)))
    firsts = lambda held: F.filter(held, lambda h, i: F.array_position(held["shingle"], h["shingle"]) == i + 1)
    stretch = lambda start, found: F.struct(F.size(found).alias("n"), (start["at"] - F.element_at(found, -1)["at"]).alias("short"), (-start["at"]).alias("back"))
    counted = F.transform("_own", lambda start: stretch(start, firsts(near(start))))
    verified = (
        candidates.join(sets, "license").withColumn("_own", own).withColumn("_best", F.array_max(counted))
        .select("doc_id", "window", "license", (-F.col("_best.back")).alias("word"), (-F.col("_best.back") - F.col("_best.short")).alias("last"), (F.col("_best.n") / F.col("_size")).alias("containment"))
        .where(F.col("containment") >= share)
    )
    found = verified.groupBy("doc_id", "window").agg(F.collect_list(F.struct("license", "word", "last", "containment")).alias("_found"))
    covers = lambda f: lambda g: (g["containment"] > f["containment"]) & (g["word"] <= f["word"]) & (g["last"] >= f["last"])
    return (
        found.select("doc_id", F.explode(F.filter("_found", lambda f: ~F.exists("_found", covers(f)))).alias("_f"))
        .groupBy("doc_id", F.col("_f.license").alias("license"))
        .agg(F.min("_f.word").alias("word"), F.max("_f.containment").alias("containment"))
    )
