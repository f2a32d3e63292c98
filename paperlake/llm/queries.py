"""Corpus-preparation jobs over a folder of tables, as functions of a session and the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.llm.contamination import contaminated
from paperlake.llm.exact_duplicates import exact_duplicates
from paperlake.llm.licenses import scan_licenses
from paperlake.llm.line_quality import line_quality
from paperlake.llm.mixing import mix_sources, ranked_sources
from paperlake.llm.near_duplicates import near_duplicates
from paperlake.llm.toxicity import toxic_spans
from paperlake.llm.url_filters import judge_urls
from paperlake.llm.warc import read_archives, write_archives
from paperlake.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """A fifth of the documents, by a checksum of the id, from which no label is learnt."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def curriculum(docs: DataFrame) -> DataFrame:
    """Schedules of mean weight 1, 2, 3, repeating over the sources by name.

    Light sources fade out over the run, heavy ones gain.
    """
    weight = F.col("rank") % 3 + 1.0
    change = (weight - 2) / 2
    return ranked_sources(docs).select("source", (weight - change).alias("from_weight"), (weight + change).alias("to_weight"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes, and when; at most three uses each."""
    docs = table(spark, folder, "documents")
    return mix_sources(docs, curriculum(docs), most_repeats=3)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by their sets of 4-word shingles, linked from 80% similarity."""
    return near_duplicates(table(spark, folder, "documents"), size=4, percent=80)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores and toxic words of all documents, learnt from four fifths of the labelled ones."""
    scored = toxic_spans(table(spark, folder, "documents"), table(spark, folder, "labels"), trainable=~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores and bad lines of all documents, learnt from four fifths of the labelled ones.

    Documents count as good from 0.3, since a good one lost costs more than a bad one kept.
    """
    scored = line_quality(table(spark, folder, "documents"), table(spark, folder, "labels"), trainable=~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "bad_lines")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical documents and the one of each that stays."""
    return exact_duplicates(table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least 80% of a benchmark item's 5-word shingles."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


#: Notices that name a licence or reserve all rights, as authors put them at the foot of a text.
LICENSE_NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
    "All-Rights-Reserved": "All rights reserved.",
}

#: Host, path and verdict of the URL rules.
URL_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]


def constant_rows(spark: SparkSession, names: list[str], rows: list[tuple[str, ...]]) -> DataFrame:
    """A few fixed rows as a part of the plan."""
    values = F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(names, row, strict=True))) for row in rows))
    return spark.range(1).select(F.inline(values))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(table(spark, folder, "documents"), constant_rows(spark, ["license", "text"], list(LICENSE_NOTICES.items())))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL rules allow or block each page."""
    return judge_urls(table(spark, folder, "pages"), constant_rows(spark, ["host", "path", "verdict"], URL_RULES))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back, without their payloads."""
    archive = scratch_path(spark, "warc")
    files = write_archives(table(spark, folder, "pages"), archive)
    return read_archives(spark, archive, files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
