"""Allow and block rules for URLs, looked up by hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_DIGITS = 8


def url_part(url: Column, group: int) -> Column:
    """The host (1) or path (2) of a URL; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict on every page's URL: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``pages`` needs ``page_id`` and ``url``; ``rules`` needs ``host``, ``path`` and ``verdict``. A rule
    fits its host and all subdomains if the URL's path starts with the rule's; the longest fitting
    rule wins, and ``block`` wins between equal rules. URLs that no rule fits get ``default``.

    Each URL is expanded into the host suffixes and path prefixes of the shapes that rules have,
    the expressions meet the rules on a short prefix of their digest, and the full digest confirms.
    Distinct URLs are judged once. Hosts are lower-cased in A-Z only. Null URLs and URLs without
    ``://`` have an empty host and path, which no rule with a host fits. Rules with a null host are
    left out; a null path fits any. Empty tables of pages give no rows.
    """
    named = rules.where("host is not null").select(
        F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), F.col("verdict").alias("_verdict")
    )
    labels = lambda host: F.size(F.split(host, r"\.", -1))
    # One pair of numbers for each distinct shape of a rule, however many rules there are.
    shapes = named.select(labels(F.col("host")).alias("labels"), F.length("path").alias("chars")).distinct().collect()
    digest = lambda text: F.sha2(text, 256)
    ruled = named.withColumn("_rule", F.concat("host", "path")).select(
        "_rule", "_verdict", F.length("host").alias("_host_chars"), digest(F.col("_rule")).alias("_digest")
    ).withColumn("_short", F.substring("_digest", 1, PREFIX_DIGITS))

    parts = pages.select(
        F.col("page_id"), F.col("url").cast("string").alias("url"),
        F.translate(url_part(F.col("url").cast("string"), 1), UPPER, LOWER).alias("host"), url_part(F.col("url").cast("string"), 2).alias("path"),
    )
    expressions = [
        F.when(
            (labels(F.col("host")) >= s.labels) & (F.length("path") >= s.chars),
            F.concat(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.chars)),
        )
        for s in sorted(shapes)
    ]
    expanded = (
        parts.select("host", "path").distinct()
        .select("host", "path", F.explode(F.array_compact(F.array(*expressions)) if expressions else F.array().cast("array<string>")).alias("_expression"))
        .withColumn("_full", digest(F.col("_expression")))
        .withColumn("_short", F.substring("_full", 1, PREFIX_DIGITS))
    )
    rank = F.struct(F.length("_rule"), "_host_chars", F.col("_verdict") == "block")
    best = (
        expanded.join(ruled, "_short").where("_full = _digest")
        .groupBy("host", "path").agg(F.max_by(F.struct("_rule", "_verdict"), rank).alias("_best"))
    )
    return parts.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("_best._rule").alias("rule"), F.coalesce("_best._verdict", F.lit(default)).alias("verdict")
    )
