"""Latent Dirichlet allocation over blocks of documents: one round of expectation-maximisation, and mixtures of new documents.

A block holds the term weights of many documents, ordered by their number of terms, so that documents with equally
many are worked on as one array by products of small matrices: ``terms`` of all entries, the ``values`` of their weights
and each entry's number of its value, ``sizes`` (entries of each document, at least one) and ``mixtures`` (documents by
topics, the weight that each topic has there).
``places`` are the same entries by term, in rows that belong to one term each, and ``found`` the terms of these rows.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

#: Priors of the topics in a document and of the terms in a topic, less one as the estimate's mode needs them.
TERM_PRIOR = 0.1
#: Entries that are worked on at a time, so that they stay in the processor's cache.
ENTRIES = 1 << 11
#: Entries that get their first topics at a time (or as many as there are terms).
FIRST_ENTRIES = 1 << 13
#: Entries in a row of one term.
ROW = 32
#: Rounds after which the mixture of a document under a fixed model has settled.
SETTLED = 40


def topic_prior(k: int) -> float:
    return 50.0 / k


def term_shares(counts: np.ndarray) -> np.ndarray:
    """Each topic's distribution over the terms, from its term weights (topics by terms)."""
    smooth = counts + TERM_PRIOR
    return smooth / smooth.sum(axis=1, keepdims=True)


def _parts(sizes: np.ndarray, length: int) -> Iterator[tuple[slice, slice]]:
    """Documents and their entries in stretches of about ``length`` entries."""
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        begin = ends[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + length, "right")))
        yield slice(first, last), slice(int(begin), int(ends[last - 1]))
        first = last


def _by_size(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of documents by size, and that of their entries."""
    order = np.argsort(sizes, kind="stable")
    begins, ordered = (np.cumsum(sizes) - sizes)[order], sizes[order]
    return order, np.repeat(begins - (np.cumsum(ordered) - ordered), ordered) + np.arange(sizes.sum())


def _alike(sizes: np.ndarray) -> Iterator[tuple[slice, slice, tuple[int, int]]]:
    """Stretches of documents with one size, their entries and the shape of these; ``sizes`` ascend."""
    doc = entry = 0
    for size, number in zip(*(x.tolist() for x in np.unique(sizes, return_counts=True)), strict=True):
        for left in range(number, 0, -max(1, ENTRIES // size)):
            docs = min(left, max(1, ENTRIES // size))
            yield slice(doc, doc + docs), slice(entry, entry + docs * size), (docs, size)
            doc, entry = doc + docs, entry + docs * size


def _deal(own: np.ndarray, weights: np.ndarray, mixtures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deal the weights of documents with equally many terms to the topics.

    ``own`` has the topics' shares of each term. Gives what an entry's share and mixture are multiplied
    with, and the new mixtures.
    """
    ratios = weights / np.matmul(own, mixtures[:, :, None])[:, :, 0]
    return ratios, mixtures * np.matmul(ratios[:, None, :], own)[:, 0]


def _first_deal(keys: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """A start that looks random but follows from the documents' keys, so that their order doesn't matter."""
    x = (keys ^ (terms.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))[None, :] + np.arange(1, k + 1, dtype=np.uint64)[:, None] * np.uint64(0xD1B54A32D192ED03)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    dealt = ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53 + 1e-9
    return dealt * (weights / dealt.sum(axis=0))


def _rows_by_term(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the entries in rows of one term each, filled up with the place after the last, and each row's term."""
    found, numbers = np.unique(terms, return_counts=True)
    rows = -(-numbers // ROW)
    shift = (np.cumsum(rows) - rows) * ROW - (np.cumsum(numbers) - numbers)
    places = np.full(rows.sum() * ROW, len(terms), dtype=np.int32)
    places[np.repeat(shift, numbers) + np.arange(len(terms))] = np.argsort(terms, kind="stable")
    return places.reshape(-1, ROW), np.repeat(found, rows)


def pack(batches: Iterator[pa.RecordBatch], k: int, n_terms: int) -> Iterator[pa.RecordBatch]:
    """Blocks with their first mixtures, pickled, from columns ``key`` and ``entries``; last, the sum of term weights.

    Documents without entries are left out.
    """
    counts = np.zeros((k, n_terms))
    for batch in batches:
        batch = batch.filter(pc.greater(pc.list_value_length(batch["entries"]), 0))
        if not batch.num_rows:
            continue
        sizes = pc.list_value_length(batch["entries"]).to_numpy(zero_copy_only=False)
        docs, order = _by_size(sizes)
        entries = batch["entries"].flatten()
        terms, weights = (entries.field(i).to_numpy(zero_copy_only=False)[order] for i in (0, 1))
        sizes, keys = sizes[docs], batch["key"].to_numpy(zero_copy_only=False).view(np.uint64)[docs]
        mixtures = np.empty((len(sizes), k))
        for docs, part in _parts(sizes, max(FIRST_ENTRIES, n_terms)):
            dealt = _first_deal(np.repeat(keys[docs], sizes[docs]), terms[part], weights[part], k)
            mixtures[docs] = np.add.reduceat(dealt, np.cumsum(sizes[docs]) - sizes[docs], axis=1).T
            for count, row in zip(counts, dealt, strict=True):
                count += np.bincount(terms[part], row, n_terms)
        # Blocks are moved twice in each round, so they are kept small: weights, of which few differ, are numbered.
        values, numbers = np.unique(weights, return_inverse=True)
        numbers, codes = numbers.astype(np.min_scalar_type(len(values))), terms.astype(np.min_scalar_type(n_terms))
        block = (codes, values, numbers, sizes.astype(np.int32), *_rows_by_term(codes), mixtures)
        yield pa.record_batch([pa.array([pickle.dumps(block)], pa.binary())], ["block"])
    yield pa.record_batch([pa.array([pickle.dumps(counts)], pa.binary())], ["block"])


def improve(blocks: Iterator, shares: np.ndarray) -> Iterator:
    """One round: blocks with new mixtures, and last the sum of their term weights by topic."""
    k, of_term = len(shares), np.ascontiguousarray(shares.T)
    counts = np.zeros(of_term.shape)
    for block in blocks:
        if isinstance(block, np.ndarray):
            continue
        terms, values, numbers, sizes, places, found, mixtures = block
        mixtures, new, ratios = mixtures + topic_prior(k), np.empty(mixtures.shape), np.zeros(len(terms) + 1)
        for docs, part, shape in _alike(sizes):
            own = of_term.take(terms[part], 0).reshape(*shape, k)
            dealt, new[docs] = _deal(own, values.take(numbers[part]).reshape(shape), mixtures[docs])
            ratios[part] = dealt.ravel()
        # A narrow type keeps more of the owners in the cache, as they are read in the order of the terms.
        owners, sums = np.zeros(len(ratios), np.min_scalar_type(len(sizes))), np.empty((len(found), k))
        owners[:-1] = np.repeat(np.arange(len(sizes)), sizes)
        for at in range(0, len(found), ENTRIES // ROW):
            row = places[at:at + ENTRIES // ROW]
            sums[at:at + len(row)] = np.matmul(ratios.take(row)[:, None, :], mixtures.take(owners.take(row), 0))[:, 0]
        first = np.unique(found, return_index=True)[1]
        counts[found[first]] += np.add.reduceat(sums, first, axis=0)
        yield terms, values, numbers, sizes, places, found, new
    yield (counts * of_term).T


def settled_mixtures(entries: pa.Array, shares: np.ndarray) -> pa.Array:
    """Each document's topic distribution under a fixed model; a flat one for documents without entries."""
    k = len(shares)
    lengths = pc.fill_null(pc.list_value_length(entries), 0).to_numpy(zero_copy_only=False)
    filled, flat = np.flatnonzero(lengths), entries.flatten()
    ordered, order = _by_size(lengths[filled])
    terms, weights = (flat.field(i).to_numpy(zero_copy_only=False)[order] for i in (0, 1))
    filled, mixtures, of_term = filled[ordered], np.zeros((len(lengths), k)), np.ascontiguousarray(shares.T)
    for docs, part, shape in _alike(lengths[filled]):
        own, weight = of_term.take(terms[part], 0).reshape(*shape, k), weights[part].reshape(shape)
        found = np.zeros((shape[0], k))
        for _ in range(SETTLED):
            found = _deal(own, weight, found + topic_prior(k))[1]
        mixtures[filled[docs]] = found
    mixtures += topic_prior(k)
    mixtures /= mixtures.sum(axis=1, keepdims=True)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(lengths) + 1) * k, pa.int32()), pa.array(mixtures.ravel()))


def weigh(tokens: pa.Array, vocabulary: pa.Array, idf: np.ndarray) -> pa.Array:
    """Per list of tokens: its distinct vocabulary terms, ascending, each with its number times ``idf``."""
    lengths = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)
    coded = tokens.flatten().dictionary_encode()
    known = pc.fill_null(pc.index_in(coded.dictionary, vocabulary), -1).to_numpy(zero_copy_only=False)
    token = pc.fill_null(coded.indices, -1).to_numpy(zero_copy_only=False)
    term = np.append(known, -1)[token].astype(np.int64)
    text = np.repeat(np.arange(len(lengths)), lengths)
    kept = term >= 0
    key, number = np.unique(text[kept] * len(idf) + term[kept], return_counts=True)
    text, term = np.divmod(key, max(len(idf), 1))
    entries = pa.StructArray.from_arrays([pa.array(term, pa.int32()), pa.array(number * idf[term])], ["term", "weight"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(lengths) + 1)), pa.int32()), entries)


# Ship this module's code with the functions, so executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRIES = T.ArrayType(T.StructType().add("term", T.IntegerType()).add("weight", T.DoubleType()))


def term_weights(vocabulary: list[str], idf: np.ndarray) -> Callable[[Column], Column]:
    """A function of an array of tokens that gives its vocabulary terms (by index) with their TF-IDF weights."""
    words = pa.array(vocabulary, pa.string())

    def entries(tokens: pa.Array) -> pa.Array:
        return weigh(tokens, words, idf)

    entries.__annotations__ = {"tokens": pa.Array, "return": pa.Array}
    return arrow_udf(entries, _ENTRIES)


def topic_mixture(shares: np.ndarray) -> Callable[[Column], Column]:
    """A function of term weights that gives a document's distribution over the topics of ``shares``."""

    def mixture(entries: pa.Array) -> pa.Array:
        return settled_mixtures(entries, shares)

    mixture.__annotations__ = {"entries": pa.Array, "return": pa.Array}
    return arrow_udf(mixture, T.ArrayType(T.DoubleType()))
