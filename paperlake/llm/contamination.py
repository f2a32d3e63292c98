"""Benchmark items inside documents: a size-partitioned MinHash containment search.

Items are short and documents may be long, so their Jaccard similarity says nothing. What counts
is containment, the share of an item's shingles that the document holds. An item's MinHash
shingles are a random sample of its set, so the share of them that a document holds estimates the
containment whatever the document's length. Items are partitioned by size: small ones are searched
by all their shingles, larger ones by ``SAMPLES`` MinHash shingles, and each partition asks for as
many common ones as keep the chance of missing a contained item below ``MISS``. Candidates are then
decided on the full shingle sets.

Documents are read where they lie and never shuffled. Items travel to them in blocks of bounded
size, one pass over the documents for each block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.shingles import shingle_sets

SAMPLES = 32
MISS = 1e-6
BLOCK_CHARS = 64_000_000
_FILTER_BITS = 20


def least_common(sampled: int, share: float) -> int:
    """Fewest common samples to ask for when each is common with probability ``share`` at least."""
    tail = 0.0
    for k in range(sampled + 1):
        tail += math.comb(sampled, k) * share**k * (1 - share) ** (sampled - k)
        if tail > MISS:
            return max(k, 1)
    return 1


class ItemIndex:
    """Sampled shingles of a block of items, with the items that each belongs to."""

    def __init__(self, texts: list[str], size: int, share: float):
        self.share = share
        self.sets = [h[a:b] for _, h, bounds in shingle_sets(pa.array(texts, pa.large_string()), size) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        factors = np.random.default_rng(10).integers(1, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        samples, owners, least = [], [], []
        for i, own in enumerate(self.sets):
            picked = own if len(own) <= SAMPLES else np.unique(own[np.argmin(own[None, :] * factors[:, None], axis=1)])
            least.append(least_common(SAMPLES, share) - (SAMPLES - len(picked)) if len(own) > SAMPLES else math.ceil(share * len(own)))
            samples.append(picked)
            owners.append(np.full(len(picked), i))
        values, owners = np.concatenate([np.zeros(0, np.uint64), *samples]), np.concatenate([np.zeros(0, np.int64), *owners])
        order = np.argsort(values, kind="stable")
        self.owners, self.least = owners[order], np.maximum(np.array(least, dtype=np.int64), 1)
        self.values, self.first = np.unique(values[order], return_index=True)
        self.first = np.append(self.first, len(values))
        self.near = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.near[self.values >> np.uint64(64 - _FILTER_BITS)] = True

    def contained(self, hashes: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
        """(document, item, common shingles) for every item that is contained in a document's sorted set."""
        likely = np.flatnonzero(self.near[hashes >> np.uint64(64 - _FILTER_BITS)])
        at = np.searchsorted(self.values, hashes[likely])
        at[at == len(self.values)] = 0
        hit = self.values[at] == hashes[likely] if len(self.values) else np.zeros(0, dtype=bool)
        likely, at = likely[hit], at[hit]
        repeats = self.first[at + 1] - self.first[at]
        doc = np.repeat(np.searchsorted(bounds, likely, side="right") - 1, repeats)
        item = self.owners[np.repeat(self.first[at] - np.cumsum(repeats) + repeats, repeats) + np.arange(repeats.sum())]
        pairs, common = np.unique(doc * len(self.sets) + item, return_counts=True)
        found = []
        for pair in pairs[common >= self.least[pairs % len(self.sets)]].tolist():
            d, i = divmod(pair, len(self.sets))
            own, whole = self.sets[i], hashes[bounds[d]:bounds[d + 1]]
            at = np.minimum(np.searchsorted(whole, own), len(whole) - 1)
            shared = int(np.count_nonzero(whole[at] == own))
            if shared >= self.share * len(own):
                found.append((d, i, shared))
        return found


def _search(items: list[int], texts: list[str], size: int, share: float):
    # Items of fewer words than a shingle are searched by shingles of their own length.
    lengths = [min(len(text.encode().split()), size) for text in texts]
    indexes = []
    for length in sorted(set(lengths) - {0}):
        own = [i for i, n in enumerate(lengths) if n == length]
        indexes.append((length, [items[i] for i in own], ItemIndex([texts[i] for i in own], length, share)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for length, names, index in indexes:
                for first, hashes, bounds in shingle_sets(batch.column(1), length):
                    found = index.contained(hashes, bounds) if len(hashes) else []
                    if found:
                        yield pa.RecordBatch.from_arrays([
                            ids.take(pa.array([first + d for d, _, _ in found])), pa.array([names[i] for _, i, _ in found], pa.int64()),
                            pa.array([len(index.sets[i]) for _, i, _ in found], pa.int64()), pa.array([n / len(index.sets[i]) for _, i, n in found], pa.float64()),
                        ], ["doc_id", "item_id", "item_shingles", "containment"])
    return run


def contaminated(docs: DataFrame, items: DataFrame, size: int = 5, share: float = 0.8, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Pairs of documents and the benchmark items they contain.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``. Returns
    ``doc_id``, ``item_id``, ``item_shingles`` and ``containment``, for pairs in which the document
    holds at least ``share`` of the item's distinct ``size``-word shingles.

    An item of fewer words is one shingle of its own length, found wherever these words follow each other. Null and
    empty texts contain nothing and are contained in nothing. Equal items under several ids are
    all reported; repeated rows of items count once, repeated documents are each reported. Empty
    tables give no rows. ``block_chars`` bounds the text of the items that travel to the executors at once.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    wanted = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").distinct()
    blocks = max(1, math.ceil((wanted.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars))
    found = []
    for block in range(blocks):
        rows = sorted(wanted.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect(), key=lambda r: (r.item_id is None, r.item_id, r.text))
        run = _search([r.item_id for r in rows], [r.text for r in rows], size, share)
        found.append(texts.mapInArrow(run, "doc_id long, item_id long, item_shingles long, containment double"))
    return reduce(DataFrame.unionAll, found)
