"""Near-duplicate texts: a multi-index Hamming join of MinHash signatures, confirmed on full shingle sets.

Each text's signature holds ``chunks * width`` MinHash values of ``BITS`` bits. The signature is
split into chunks, and each chunk is indexed once for every value that may differ, with that value
left out. By the pigeonhole principle two signatures that differ in fewer than ``2 * chunks``
values agree on such a key, so every pair below that distance meets. Unlike texts can share a key
too, so texts that meet are compared by a second sketch, the smallest hashes of their shingle sets.
Only pairs that may be similar form candidate clusters, and inside each cluster the links are
decided on the full shingle sets.

Texts with equal shingle sets are collapsed first, so copies cost one row each. A group that is
too large for one task is dealt out in pairs of blocks, and a task returns a spanning forest, not
all its links.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.llm.shingles import BASE, mix, shingle_sets
from paperlake.operators.components import connected_components
from paperlake.session import stored

BITS = 16
CHUNKS, WIDTH = 8, 5
BLOCK_SHINGLES = 2_000_000
#: Smallest shingle hashes kept of each text, and texts of one key that a task compares by them.
SKETCH = 128
BLOCK_SKETCHES = 2_000
#: Ids of texts that share a key, or members of candidate clusters (two numbers each), that every executor may hold; beyond it, texts are shuffled to them.
BROADCAST_ROWS = 2_000_000

_ROW = "doc_id long, n_shingles long, shingle_set binary, keys array<long>, smallest array<int>"
_LINK = "a long, b long"


def signature_keys(hashes: np.ndarray, bounds: np.ndarray, chunks: int = CHUNKS, width: int = WIDTH) -> np.ndarray:
    """Index keys of non-empty shingle sets: one row per set, ``chunks * width`` 64-bit keys each."""
    factors = np.random.default_rng(3).integers(1, 1 << 63, chunks * width, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values = np.empty((chunks * width, len(bounds) - 1), dtype=np.uint64)
    for k, factor in enumerate(factors):
        np.minimum.reduceat(hashes * factor, bounds[:-1], out=values[k])
    values = mix(values) & np.uint64((1 << BITS) - 1)
    keys = np.empty((len(bounds) - 1, chunks * width), dtype=np.uint64)
    for chunk in range(chunks):
        for left_out in range(width):
            key = np.full(len(bounds) - 1, chunk * width + left_out, dtype=np.uint64)
            for k in range(width):
                if k != left_out:
                    key = key * np.uint64(BASE) + values[chunk * width + k]
            keys[:, chunk * width + left_out] = mix(key)
    return keys


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, hashes, bounds in shingle_sets(batch.column(1), size):
                counts = np.diff(bounds)
                full = np.flatnonzero(counts)
                keys = signature_keys(hashes, np.append(bounds[full], bounds[-1])) if len(full) else np.zeros((0, CHUNKS * WIDTH), np.uint64)
                offsets = np.concatenate([[0], np.cumsum(np.where(counts > 0, CHUNKS * WIDTH, 0))])
                kept = np.minimum(counts, SKETCH)
                starts = np.concatenate([[0], np.cumsum(kept)])
                smallest = hashes[np.repeat(bounds[:-1] - starts[:-1], kept) + np.arange(starts[-1])] >> np.uint64(33)
                data = memoryview(np.ascontiguousarray(hashes)).cast("B")
                yield pa.RecordBatch.from_arrays([
                    ids.slice(first, len(counts)),
                    pa.array(counts.astype(np.int64)),
                    pa.array([hashlib.blake2b(data[8 * a:8 * b], digest_size=16).digest() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(keys.ravel().view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(smallest.astype(np.int32))),
                ], ["doc_id", "n_shingles", "shingle_set", "keys", "smallest"])
    return run


def spanning_roots(n: int, linked: Callable[[int], np.ndarray], centre: int) -> np.ndarray:
    """The smallest index linked to each of ``n`` items, directly or through others.

    ``linked(i)`` marks the items that item i links to, itself included. Items that already share a
    component with ``centre`` are not compared again among themselves, which changes no component.
    """
    root = np.arange(n)
    for i in sorted(range(n), key=lambda i: i != centre):
        if i == centre or root[i] != root[centre]:
            joined = np.unique(root[linked(i)])
            root[np.isin(root, joined)] = joined[0]
    return root


def spanning_links(hashes: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For shingle sets laid end to end: the smallest index linked to each, directly or through others.

    Sets link when 100 * intersection >= percent * union.
    """
    sizes = np.diff(bounds)
    if len(sizes) < 2:
        return np.arange(len(sizes))
    values, at = np.unique(hashes, return_inverse=True)
    mark = np.zeros(len(values), dtype=np.int64)

    def linked(i: int) -> np.ndarray:
        own = at[bounds[i]:bounds[i + 1]]
        mark[own] = 1
        common = np.add.reduceat(mark[at], bounds[:-1])
        mark[own] = 0
        return 100 * common >= percent * (sizes + sizes[i] - common)

    return spanning_roots(len(sizes), linked, int(np.argmax(np.add.reduceat(np.bincount(at)[at], bounds[:-1]) / sizes)))


def least_share(percent: int) -> float:
    """The share of common hashes in two sketches that texts of ``percent`` similarity stay below once in a million times."""
    p = percent / 100
    return p - 5 * math.sqrt(p * (1 - p) / SKETCH)


def may_be_similar(a: Column, b: Column, share: float) -> Column:
    """Whether two sketches have at least ``share`` of their hashes in common, up to where both are complete."""
    last = lambda x: F.when(F.size(x) >= SKETCH, F.element_at(x, -1)).otherwise((1 << 31) - 1)
    known = lambda x: F.size(F.filter(x, lambda v: v <= F.least(last(a), last(b))))
    common = F.size(F.array_intersect(a, b))
    return common >= share * (known(a) + known(b) - common)


def sketch_links(sketches: list[np.ndarray], share: float) -> np.ndarray:
    """As ``spanning_links``, for sketches that ``may_be_similar``."""
    sizes = np.array([len(s) for s in sketches])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    values = np.concatenate(sketches)
    last = np.where(sizes >= SKETCH, values[bounds[1:] - 1], (1 << 31) - 1)

    def linked(i: int) -> np.ndarray:
        own = sketches[i]
        at = np.minimum(np.searchsorted(own, values), len(own) - 1)
        common = np.add.reduceat((own[at] == values).astype(np.int64), bounds[:-1])
        known = np.add.reduceat((values <= last[i]).astype(np.int64), bounds[:-1]) + np.searchsorted(own, last, side="right")
        near = common >= share * (known - common)
        near[i] = True
        return near

    return spanning_roots(len(sketches), linked, 0)


def _by_task(roots: Callable[[list], np.ndarray]):
    """Links of each task's rows (task, doc_id, value), which lie together; ``roots`` gets the values by ascending doc_id."""
    def links(ids: list[int], values: list) -> pa.RecordBatch:
        order = np.argsort(np.array(ids), kind="stable")
        ids = np.array(ids)[order]
        root = roots([values[i] for i in order])
        other = np.flatnonzero(root != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[root[other]]), pa.array(ids[other])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, values = None, [], []
        for batch in batches:
            column = batch.column(2)
            rows = (v.values.to_numpy() for v in column) if pa.types.is_list(column.type) else column.to_pylist()
            for key, doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), rows, strict=True):
                if key != group and ids:
                    yield links(ids, values)
                    ids, values = [], []
                group = key
                ids.append(doc_id)
                values.append(value)
        if ids:
            yield links(ids, values)
    return run


def _confirm(size: int, percent: int):
    def roots(texts: list[str]) -> np.ndarray:
        parts = list(shingle_sets(pa.array(texts, pa.large_string()), size))
        bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(b) for _, _, b in parts]))])
        return spanning_links(np.concatenate([h for _, h, _ in parts]), bounds, percent)
    return _by_task(roots)


def _dealt(members: DataFrame, group: str, weight: Column, limit: int) -> DataFrame:
    """Tasks (``task``, ``doc_id``) in which any two members of a group meet, each with at most about twice ``limit`` of ``weight``."""
    blocks = members.groupBy(group).agg(F.ceil(F.sum(weight) / limit).cast("int").alias("blocks"))
    return (
        members.join(blocks, group).withColumn("_own", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")).alias("task"), F.col("rep").alias("doc_id"))
    )


def _linked_in_tasks(rows: DataFrame, work) -> DataFrame:
    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(work, _LINK)


def _small(ids: DataFrame) -> DataFrame:
    """``ids`` of a stored table, broadcast if every executor may hold them."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def candidate_links(sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join all texts which share a key and may be similar.

    ``sets`` has the ``rep`` and ``keys`` of each distinct shingle set, ``sketches`` the ``smallest`` hashes by ``doc_id``.

    Each text is compared with the first one of its key. Where all are close to it, they are joined
    already; only the other keys' texts are compared among themselves.
    """
    share = least_share(percent)
    keyed = sets.select("rep", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("rep").alias("centre"), F.count("*").alias("n")).where("n > 1").select("key", "centre")
    met = stored(keyed.join(shared, "key"))
    wanted = _small(stored(met.select("rep").distinct()))
    known = stored(sketches.withColumnRenamed("doc_id", "rep").join(wanted, "rep").select("rep", "smallest").dropDuplicates(["rep"]))
    sketch = lambda name: known.select(F.col("rep").alias(name), F.col("smallest").alias(f"of_{name}"))
    pairs = stored(
        met.where("rep <> centre").select("centre", "rep").distinct().join(sketch("rep"), "rep").join(sketch("centre"), "centre")
        .select("centre", "rep", may_be_similar(F.col("of_rep"), F.col("of_centre"), share).alias("near"))
    )
    unsettled = met.join(pairs.where("not near"), ["centre", "rep"]).select("key").distinct()
    members = stored(met.join(unsettled, "key").select("key", "rep"))
    # Keys with equal members are compared once.
    sets_of = members.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("rep")).alias("members"))
    once = sets_of.groupBy("n", "members").agg(F.min("key").alias("key")).select("key")
    tasks = _dealt(stored(members.join(once, "key")), "key", F.lit(1), BLOCK_SKETCHES)
    rows = tasks.join(sketch("doc_id"), "doc_id").select("task", "doc_id", "of_doc_id")
    others = _linked_in_tasks(rows, _by_task(lambda sketches: sketch_links(sketches, share)))
    return pairs.where("near").select(F.col("centre").alias("a"), F.col("rep").alias("b")).unionAll(others).distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Groups of texts linked by the similarity of their sets of ``size``-word shingles.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id reachable over links, its own included)
    and ``kept`` (true for the document with that id).

    A text shorter than ``size`` words is one shingle. Null and empty texts, and texts of white
    space only, have no shingles, link with nothing and are kept. Rows repeated under one doc_id
    are the same document: each gets the same result. A null doc_id gives a null component and
    is kept. An empty table gives no rows.
    """
    sketches = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_sketches(size), _ROW))
    sets = stored(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("shingle_set").agg(F.min_by(F.struct("n_shingles", "keys"), "doc_id").alias("_s"), F.min("doc_id").alias("rep"))
        .select("shingle_set", "rep", "_s.*")
    )
    clusters = connected_components(stored(candidate_links(sketches, sets, percent))).select(F.col("node").alias("rep"), F.col("root").alias("cluster"))
    members = stored(clusters.join(sets.select("rep", "n_shingles"), "rep"))
    dealt = stored(_dealt(members, "cluster", F.col("n_shingles"), block_shingles))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(_small(dealt), "doc_id")
    links = _linked_in_tasks(texts.select("task", "doc_id", "text"), _confirm(size, percent))
    roots = connected_components(stored(links))
    found = sets.select("shingle_set", "rep").join(roots, F.col("rep") == F.col("node"), "left").select("shingle_set", F.coalesce("root", "rep").alias("_root"))
    component = F.when(F.col("n_shingles") > 0, F.col("_root")).otherwise(F.col("doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "shingle_set").join(found, "shingle_set", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
