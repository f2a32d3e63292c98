"""A trie of conversations by their turns, to see what common beginnings would save.

Sorted by their turns, the conversations that share a beginning stand side by side: they are the rows
around any of them whose neighbours have at least so many turns in common. A sparse table holds the
minimum of these common lengths over runs of 1, 2, 4, ... rows, so every beginning finds the ends of
its run by its own binary search, and sums over the run come from prefix sums.

The sorted rows are cut into blocks, one table each. Only beginnings of a block's first or last row can
go on in another block, so only those are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.session import stored

#: Bytes of a turn's digest.
DIGEST = 16
NO_CONVERSATIONS = hashlib.sha256(b"").hexdigest()

_NODES = (
    "node string, parent string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string"
)


def _same_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per sequence of turns: number of conversations, the smallest id and a digest of all ids. Rows come sorted."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    out = []
    for sequence, own in groupby(rows, key=lambda r: r[0]):
        digest, count, smallest = hashlib.sha256(), 0, None
        for _, conv in own:
            digest.update(f",{conv}".encode() if count else str(conv).encode())
            smallest = conv if smallest is None else smallest
            count += 1
        out.append({"sequence": sequence, "n": count, "conv_id": smallest, "ends_sha256": digest.hexdigest()})
        if len(out) == 10_000:
            yield pa.RecordBatch.from_pylist(out)
            out = []
    if out:
        yield pa.RecordBatch.from_pylist(out)


def sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """Minimum of each run of 1, 2, 4, ... values, by the run's first position."""
    table = [values]
    while 2 << (len(table) - 1) <= len(values):
        half, last = 1 << (len(table) - 1), table[-1]
        table.append(np.minimum(last[:-half], last[half:]))
    return table


def run_ends(table: list[np.ndarray], row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row of the run around ``row`` whose neighbours have ``depth`` turns in common.

    ``table`` is over what each row has in common with the row before it.
    """
    left, right, n = row.copy(), row.copy(), len(table[0])
    for k in range(len(table) - 1, -1, -1):
        width, lowest = 1 << k, table[k]
        further = right + width < n
        further[further] = lowest[right[further] + 1] >= depth[further]
        right[further] += width
        further = left - width >= 0
        further[further] = lowest[left[further] - width + 1] >= depth[further]
        left[further] -= width
    return left, right


def _common_turns(turns: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many turns each row has in common with the row before it; -1 for the first."""
    shared = np.minimum(length[1:], length[:-1])
    at = np.concatenate([[0], np.cumsum(shared)])
    place = np.arange(at[-1]) - np.repeat(at[:-1], shared)
    differs = (turns[np.repeat(start[:-1], shared) + place] != turns[np.repeat(start[1:], shared) + place]).any(axis=1)
    out = shared.copy()
    where = np.flatnonzero(differs)
    np.minimum.at(out, np.repeat(np.arange(len(shared)), shared)[where], place[where])
    return np.concatenate([[-1], out])


def _beginnings(key: bytes) -> list[str]:
    """A name for each beginning of a sequence, the empty one included."""
    digest = hashlib.blake2b(digest_size=DIGEST)
    names = [digest.hexdigest()]
    for at in range(0, len(key), DIGEST):
        digest.update(key[at:at + DIGEST])
        names.append(digest.copy().hexdigest())
    return names


def _block_nodes(block: pa.Table) -> pa.Table:
    """The nodes of one block. Those that may go on in another block are named; the last row of the block before has a null ``n``."""
    block = block.take(pc.sort_indices(block, sort_keys=[("turns", "ascending")])).combine_chunks()
    keys = block["turns"].to_pylist()
    length = np.array([len(k) // DIGEST for k in keys], dtype=np.int64)
    start = np.concatenate([[0], np.cumsum(length)])[:-1]
    common = _common_turns(np.frombuffer(b"".join(keys), dtype=np.uint64).reshape(-1, DIGEST // 8), start, length)
    before = np.concatenate([[-2], length[:-1]])
    extends = common == before
    skip = int(block["n"][0].as_py() is None)
    if skip == len(keys):
        return pa.Table.from_pylist([], schema=_SCHEMA)
    block, keys, length, common, extends = block.slice(skip), keys[skip:], length[skip:], common[skip:], extends[skip:]

    n, conv = block["n"].to_numpy(), block["conv_id"].to_numpy()
    sizes = block["sizes"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    written = np.concatenate([[0], np.cumsum(sizes)])
    start = np.concatenate([[0], np.cumsum(length)])[:-1]
    total = written[start + length] - written[start]

    # A row brings the beginnings that the row before it lacks. The first row stands for all of its own.
    least = common + 1
    least[0] = 0
    count = length - least + 1
    base = np.concatenate([[0], np.cumsum(count)])
    row = np.repeat(np.arange(len(keys)), count)
    depth = np.arange(base[-1]) - base[row] + least[row]
    table = sparse_table(common)
    _, last = run_ends(table, row, depth)
    above, _ = run_ends(table, row, np.maximum(depth - 1, 0))
    parent = np.where(depth > 0, base[above] + depth - 1 - least[above], -1)
    fresh = depth > common[row]

    sums = lambda values: np.concatenate([[0], np.cumsum(values)])
    members, texts, new = sums(n), sums(n * total), sums(total - (written[start + np.maximum(common, 0)] - written[start]))
    prefixes = sums(extends)
    outside = written[start[row] + np.maximum(depth - 1, 0)] - written[start[row]]
    n_convs = members[last + 1] - members[row]
    once = new[last + 1] - new[row + 1] + np.where(fresh, total[row] - outside, new[row + 1] - new[row])
    leaves = last - row + 1 - (prefixes[last + 1] - prefixes[row + 1]) - np.where(fresh, 0, extends[row])
    smallest, width = sparse_table(conv), np.log2(last - row + 1).astype(np.int64)
    first_conv = np.empty(len(row), dtype=np.int64)
    for k, lowest in enumerate(smallest):
        at = np.flatnonzero(width == k)
        first_conv[at] = np.minimum(lowest[row[at]], lowest[last[at] - (1 << k) + 1])

    open_ = ~fresh | (last == len(keys) - 1)
    names = np.full(len(row), None, dtype=object)
    for end, at in ((0, np.flatnonzero(~fresh)), (-1, np.flatnonzero(last == len(keys) - 1))):
        names[at] = np.array(_beginnings(keys[end]), dtype=object)[depth[at]]
    inner = (parent >= 0) & ~open_[parent]
    ends = np.full(len(row), None, dtype=object)
    ends[base[:-1] + length - least] = block["ends_sha256"].to_pylist()
    return pa.Table.from_arrays([
        pa.array(names, pa.string()), pa.array(np.where((parent >= 0) & ~inner, names[parent], None), pa.string()),
        pa.array(first_conv), pa.array(depth), pa.array(first_conv[parent], mask=~inner), pa.array(n_convs),
        pa.array(np.bincount(parent[fresh & (parent >= 0)], minlength=len(row))), pa.array(leaves),
        pa.array(texts[last + 1] - texts[row] - outside * n_convs - once), pa.array(ends, pa.string()),
    ], schema=_SCHEMA)


_SCHEMA = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in _NODES.split(", "))])


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turns as one value of digests, with the bytes of their texts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST)
    row = F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn").alias("turn"), role.alias("role"), digest.alias("digest"), F.octet_length(text).alias("size"))
    told = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(row)).alias("told"))
    if conversations is not None:
        told = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().join(told, "conv_id", "full")
    none = F.array().cast("array<string>")
    written = told.select(
        "conv_id", F.unhex(F.array_join(F.coalesce("told.digest", none), "")).alias("turns"),
        F.coalesce("told.size", F.array().cast("array<int>")).alias("sizes"),
    )
    return written.withColumn("sequence", F.sha2("turns", 256))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_rows: int = 50_000) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations`` may name further
    ids (``conv_id``) of conversations without turns.

    A node is a beginning of ``depth`` turns. ``conv_id`` is the smallest id of its ``n_convs``
    conversations, ``parent_conv_id`` that of the beginning with one turn less (null for the empty
    one). ``n_children`` counts the beginnings with one turn more, ``n_leaves`` those at or below the
    node that nothing follows. ``saved_tokens`` are the bytes of UTF-8 text at or below the node that
    need not be processed again if each beginning is processed once. ``ends_sha256`` is the digest of
    the ids, ascending and comma-joined, of the conversations that end at the node.

    Turns are ordered by ``turn``, null first, then by role and a digest of the text; repeated rows
    are all kept. Null roles and texts count as empty, and rows with a null ``conv_id`` are left out.
    No conversations give no rows. Texts are hashed where they are read; a conversation must fit into
    a task as ``DIGEST`` bytes a turn.
    """
    sequences = stored(_sequences(turns, conversations))
    members = sequences.select("sequence", "conv_id").repartition("sequence").sortWithinPartitions("sequence", "conv_id")
    counted = members.mapInArrow(_same_conversations, "sequence string, n long, conv_id long, ends_sha256 string")
    distinct = stored(sequences.groupBy("sequence").agg(F.first("turns").alias("turns"), F.first("sizes").alias("sizes")).join(counted, "sequence").drop("sequence"))
    blocks = distinct.count() // block_rows + 1
    sorted_ = stored(distinct.repartitionByRange(blocks, "turns").withColumn("block", F.spark_partition_id()))
    # One row for each block: the last row of the block before it.
    ends = sorted_.groupBy("block").agg(F.max("turns").alias("turns"))
    lead = ends.select(F.lead("block").over(Window.orderBy("block")).alias("block"), "turns").where("block is not null")
    nodes = stored(sorted_.unionByName(lead, allowMissingColumns=True).groupBy("block").applyInArrow(_block_nodes, _NODES))

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    joined = stored(nodes.where("node is not null").groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *sums, F.max("ends_sha256").alias("ends_sha256"),
    ))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    within = nodes.where("node is null and parent is null").select(columns)
    across = joined.unionByName(nodes.where("node is null and parent is not null").drop("parent_conv_id"))
    parents = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    out = within.unionByName(across.join(parents, "parent", "left").select(columns))
    return out.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_CONVERSATIONS)))
