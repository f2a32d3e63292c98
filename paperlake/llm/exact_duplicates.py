"""Exact duplicates by content-defined chunk recipes.

A text is cut where a rolling hash of its last bytes says so, so equal passages give equal chunks
wherever they stand. Chunks get short identifiers that are verified against their full digests,
and texts are compared as ordered lists of identifiers: whole texts are read once and never moved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.shingles import running_hash, slices, text_bytes
from paperlake.session import stored

WINDOW = 48
MIN_CHUNK = 512
MEAN_CHUNK_BITS = 11

_RECIPE = "doc_id long, text_sha256 string, chunks array<struct<id: long, digest: binary>>"


def chunk_ends(raw: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    """Ends of each text's chunks, as offsets into ``raw``; an empty text has none."""
    sums, inverse = running_hash(raw)
    rolled = (sums[WINDOW:] - sums[:-WINDOW]) * inverse[:len(sums) - WINDOW] if len(raw) >= WINDOW else sums[:0]
    cuts = np.flatnonzero(rolled >> np.uint64(64 - MEAN_CHUNK_BITS) == 0) + WINDOW
    out = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        ends, last = [], start
        for cut in cuts[np.searchsorted(cuts, start + WINDOW):np.searchsorted(cuts, end)].tolist():
            if cut - last >= MIN_CHUNK:
                ends.append(cut)
                last = cut
        out.append([*ends, end] if end > start else [])
    return out


def _recipes(id_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = text_bytes(batch.column(1))
            for first, end in slices(offsets):
                part, own = raw[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
                data = memoryview(np.ascontiguousarray(part))
                whole, recipes = [], []
                for start, ends in zip(own[:-1].tolist(), chunk_ends(part, own), strict=True):
                    digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip([start, *ends], ends, strict=False)]
                    recipes.append([{"id": int.from_bytes(d[:id_bytes], "big", signed=True), "digest": d} for d in digests])
                    whole.append(hashlib.sha256(data[start:ends[-1] if ends else start]).hexdigest())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, end - first), pa.array(whole, pa.string()),
                    pa.array(recipes, pa.list_(pa.struct([("id", pa.int64()), ("digest", pa.binary())]))),
                ], ["doc_id", "text_sha256", "chunks"])
    return run


def exact_duplicates(docs: DataFrame, id_bytes: int = 8) -> DataFrame:
    """Groups of identical texts; of each, the row with the largest doc_id stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, one row per row of ``docs``.

    A null text counts as empty, and all empty texts are one group. Nothing is normalised. Rows
    repeated under one doc_id are one document and stay or go together; they count in the group's
    size. A null doc_id never stays while the group has another; a group of only null ids is kept.
    An empty table gives no rows. ``id_bytes`` is the length of the short chunk identifiers.
    """
    recipes = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_recipes(id_bytes), _RECIPE))
    ambiguous = stored(
        recipes.select(F.explode("chunks").alias("c")).groupBy("c.id")
        .agg(F.min("c.digest").alias("_low"), F.max("c.digest").alias("_high")).where("_low <> _high").select("id")
    )
    if ambiguous.isEmpty():
        listed = recipes.select("doc_id", "text_sha256", F.col("chunks.id").cast("array<string>").alias("recipe"))
    else:  # chunks that share a short identifier go by their digests
        chunk = recipes.select("doc_id", "text_sha256", F.posexplode_outer("chunks").alias("at", "c")).select("*", "c.*").drop("c")
        named = chunk.join(ambiguous.withColumn("_shared", F.lit(True)), "id", "left")
        name = F.when(F.col("_shared"), F.hex("digest")).otherwise(F.col("id").cast("string"))
        once = named.select("text_sha256", "at", name.alias("name")).distinct()
        lists = once.groupBy("text_sha256").agg(F.array_sort(F.collect_list(F.struct("at", "name")))["name"].alias("recipe"))
        listed = recipes.select("doc_id", "text_sha256").join(lists, "text_sha256")
    groups = listed.groupBy("recipe", "text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return listed.join(groups, ["recipe", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
    )
