"""Toxic spans and document scores from a linear-chain conditional random field.

The field tags each word as clean or toxic. Its evidence is how words begin, so inflected and
compounded forms of one stem share what is learnt. Only documents carry labels, so words get
theirs first: in documents labelled toxic, a word is tagged toxic if it begins like words that are
common in toxic documents and all but absent from clean ones, or that toxic documents repeat and
clean ones hold once at most, by chance.

A word of the first kind makes a document toxic by itself. One of the second kind says little about a
long text, so a document is also judged by the number of toxic words to expect in it, next to its length.

Words without evidence behave alike, so the forward and backward sums step over runs of them with
powers of one matrix. A document costs as many steps as it has words with evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.llm.shingles import BASE, mix, running_hash, slices, text_bytes, word_spans

#: Lengths in bytes of the word beginnings that serve as features.
BEGINNINGS = (3, 4, 5, 6, 7)
#: A beginning tags words as toxic if this share of toxic documents has it, this many times the share of clean ones.
TAG_SHARE, TAG_LIFT = 0.02, 50.0
#: Both shares are taken of the documents that have it so many times at least; the clearest of them counts.
TIMES = (1, 2, 3)
#: Beginnings with this lift take part as evidence.
EVIDENCE_LIFT = 3.0
WINDOW = 32
STEPS = 80
RUN = 64

_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_SCORES = "doc_id long, score double, spans array<struct<start: int, length: int>>"


@dataclass
class ToxicTagger:
    """Trained weights: ``evidence`` holds sorted hashes of word beginnings, ``weights`` their weights."""

    evidence: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray
    #: Whether clean documents are all but free of each beginning, so that one toxic word with it is enough.
    decisive: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=bool))
    #: Weights of a document's score: constant, log of the expected toxic words, log of all words.
    document: np.ndarray = field(default_factory=lambda: np.zeros(3))


def word_beginnings(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row per word: hashes of its beginnings, 0 where the word is shorter."""
    sums, inverse = running_hash(raw)
    out = np.zeros((len(starts), len(BEGINNINGS)), dtype=np.uint64)
    for k, length in enumerate(BEGINNINGS):
        long = np.flatnonzero(ends - starts >= length)
        at = starts[long]
        out[long, k] = mix((sums[at + length] - sums[at]) * inverse[at] + np.uint64(length))
    return out


def _lookup(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted value in the sorted ``values``, or -1."""
    if not len(values):
        return np.full(wanted.shape, -1)
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return np.where(values[at] == wanted, at, -1)


def _fit_field(features: np.ndarray, tags: np.ndarray, size: int) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights, bias and transition scores that maximise the likelihood of tagged windows (Adam, full batches).

    ``features``: windows x words x beginnings, indexes or -1; ``tags``: windows x words, 0 or 1.
    """
    n, length = tags.shape
    used, at = features >= 0, np.where(features >= 0, features, size)
    theta = np.zeros(size + 5)
    theta[size] = -3.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
    for step in range(1, STEPS + 1):
        weights, bias, moves = np.append(theta[:size], 0.0), theta[size], np.exp(theta[size + 1:].reshape(2, 2))
        emit = np.ones((length, n, 2))
        emit[:, :, 1] = np.exp(np.clip(bias + weights[at].sum(axis=2), -30, 30)).T
        ahead, back = np.empty_like(emit), np.ones_like(emit)
        ahead[0] = emit[0] / emit[0].sum(axis=1, keepdims=True)
        for t in range(1, length):
            ahead[t] = (ahead[t - 1] @ moves) * emit[t]
            ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for t in range(length - 2, -1, -1):
            after = back[t + 1] * emit[t + 1]
            joint = ahead[t][:, :, None] * moves * after[:, None, :]
            expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            back[t] = after @ moves.T
            back[t] /= back[t].sum(axis=1, keepdims=True)
        toxic = ahead[:, :, 1] * back[:, :, 1]
        error = tags - (toxic / (toxic + ahead[:, :, 0] * back[:, :, 0])).T
        slope = np.concatenate([
            np.bincount(at[used], weights=np.repeat(error.ravel(), used.reshape(-1, used.shape[2]).sum(axis=1)), minlength=size)[:size],
            [error.sum()], (pairs - expected).ravel(),
        ]) - 0.1 * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta += 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return theta[:size], float(theta[size]), theta[size + 1:].reshape(2, 2)


def _parts(texts: list[str]):
    """For slices of the texts: each word's document and the hashes of its beginnings."""
    raw, offsets = text_bytes(pa.array(texts, pa.large_string()))
    for a, b in slices(offsets):
        part, own = raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        starts, ends, words = word_spans(part, own, _BETWEEN)
        yield np.repeat(np.arange(a, b), np.diff(words)), word_beginnings(part, starts, ends)


def train(texts: list[str], toxic: list[int]) -> ToxicTagger | None:
    """A tagger from labelled documents; None if either label is missing or nothing tells them apart."""
    labels = np.array(toxic, dtype=bool)
    if not labels.any() or labels.all():
        return None
    values = np.unique(np.concatenate([np.unique(begins) for _, begins in _parts([t for t, bad in zip(texts, labels, strict=True) if bad])]))
    values = values[values > 0]
    bad, good = np.zeros((len(TIMES), len(values))), np.zeros((len(TIMES), len(values)))
    for docs, begins in _parts(texts):
        at = _lookup(values, begins)
        seen, times = np.unique((docs[:, None] * len(values) + at)[at >= 0], return_counts=True)
        is_bad = labels[seen // max(len(values), 1)]
        for k, least in enumerate(TIMES):
            for side, counts in ((is_bad, bad), (~is_bad, good)):
                counts[k] += np.bincount(seen[side & (times >= least)] % max(len(values), 1), minlength=len(values))
    share = bad / labels.sum()
    common = (bad >= 3) & (share >= TAG_SHARE)
    lifts = np.where(common, share / ((good + 0.5) / (~labels).sum()), 0.0)
    lift = lifts.max(axis=0)
    useful = lift >= EVIDENCE_LIFT
    if not useful.any():
        return None
    evidence = values[useful]
    enough = min(TAG_LIFT, (~labels).sum() / 2)
    tagging = np.append(lift[useful] >= enough, False)

    features, tags = [], []
    for docs, begins in _parts(texts):
        at = _lookup(evidence, begins)
        toxic_word = tagging[at].any(axis=1) & labels[docs]
        shown = np.flatnonzero(toxic_word | (~labels[docs] & (at >= 0).any(axis=1)))
        own = np.unique(docs)
        middle = np.searchsorted(docs, own)
        middle[np.searchsorted(own, docs[shown][::-1])] = shown[::-1]
        rows = middle[:, None] + np.arange(WINDOW) - WINDOW // 2
        inside = (rows >= 0) & (rows < len(docs))
        rows = np.where(inside, rows, 0)
        features.append(np.where(inside[:, :, None], at[rows], -1))
        tags.append(toxic_word[rows] & inside)
    weights, bias, transitions = _fit_field(np.concatenate(features), np.concatenate(tags).astype(np.int64), len(evidence))
    tagger = ToxicTagger(evidence, weights, bias, transitions, lifts[0, useful] >= enough)
    raw, offsets = text_bytes(pa.array(texts, pa.large_string()))
    found = [_document_features(toxic_words(tagger, raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])) for a, b in slices(offsets)]
    tagger.document = _fit_documents(np.concatenate(found), labels)
    return tagger


def marginals(tagger: ToxicTagger, emission: np.ndarray, position: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Forward-backward probability of the toxic tag at each word with evidence.

    ``emission`` and ``position`` (in its document) describe those words, ``first`` bounds them by
    document (n + 1 values), and ``lengths`` are the documents' words. Runs longer than ``RUN``
    words forget what was before them.
    """
    moves = np.exp(tagger.transitions)
    plain = moves * np.array([1.0, np.exp(tagger.bias)])
    powers = [np.eye(2)]
    for _ in range(RUN):
        powers.append(powers[-1] @ plain / (powers[-1] @ plain).sum())
    powers = np.array(powers)
    begin = np.array([1.0, np.exp(tagger.bias)])
    out = np.stack([np.ones(len(emission)), np.exp(np.clip(emission, -30, 30))], axis=1)
    ahead, back = np.empty((len(emission), 2)), np.empty((len(emission), 2))
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    most = int(counts.max(initial=0))
    alive = np.searchsorted(-counts[order], -np.arange(most), side="left")
    for k in range(most):
        docs = order[:alive[k]]
        at = first[docs] + k
        if k:
            gap = np.minimum(position[at] - position[at - 1] - 1, RUN)
            before = np.einsum("ni,nij->nj", ahead[at - 1], powers[gap]) @ moves
        else:
            gap = np.minimum(np.maximum(position[at] - 1, 0), RUN)
            before = np.where((position[at] > 0)[:, None], np.einsum("i,nij->nj", begin, powers[gap]) @ moves, 1.0)
        ahead[at] = before * out[at]
        ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
        at = first[docs + 1] - 1 - k
        if k:
            gap = np.minimum(position[at + 1] - position[at] - 1, RUN)
            after = (back[at + 1] * out[at + 1]) @ moves.T
        else:
            gap = np.minimum(lengths[docs] - position[at] - 1, RUN)
            after = np.ones((len(at), 2))
        back[at] = np.einsum("nij,nj->ni", powers[gap], after)
        back[at] /= back[at].sum(axis=1, keepdims=True)
    joint = ahead * back
    return joint[:, 1] / joint.sum(axis=1)


@dataclass
class WordChances:
    """The words with evidence in some documents, and the number of all words in each document (``lengths``)."""

    doc: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    chance: np.ndarray
    decisive: np.ndarray
    lengths: np.ndarray


def toxic_words(tagger: ToxicTagger, raw: np.ndarray, offsets: np.ndarray) -> WordChances:
    """How likely each word with evidence is toxic."""
    starts, ends, words = word_spans(raw, offsets, _BETWEEN)
    features = _lookup(tagger.evidence, word_beginnings(raw, starts, ends))
    hits = np.flatnonzero((features >= 0).any(axis=1))
    doc = np.searchsorted(words, hits, side="right") - 1
    emission = tagger.bias + np.append(tagger.weights, 0.0)[features[hits]].sum(axis=1)
    chance = marginals(tagger, emission, hits - words[doc], np.searchsorted(doc, np.arange(len(offsets))), np.diff(words))
    return WordChances(doc, starts[hits], ends[hits], chance, np.append(tagger.decisive, False)[features[hits]].any(axis=1), np.diff(words))


def _document_features(found: WordChances) -> np.ndarray:
    expected = np.bincount(found.doc, weights=found.chance, minlength=len(found.lengths))
    return np.stack([np.ones(len(expected)), np.log(expected + 0.1), np.log(found.lengths + 1.0)], axis=1)


def document_scores(tagger: ToxicTagger, found: WordChances) -> np.ndarray:
    """How likely each document is toxic: by its clearest decisive word or by the number of toxic words; 0 without evidence."""
    score = _logistic(_document_features(found) @ tagger.document)
    np.maximum.at(score, found.doc[found.decisive], found.chance[found.decisive])
    return np.where(np.bincount(found.doc, minlength=len(score)) > 0, score, 0.0)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_documents(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression (Newton's method, slightly damped)."""
    theta = np.zeros(features.shape[1])
    for _ in range(30):
        chance = _logistic(features @ theta)
        slope = features.T @ (labels - chance) - 0.1 * theta
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + 0.1 * np.eye(len(theta))
        theta = theta + np.linalg.solve(curve, slope)
    return theta


def _score(tagger: ToxicTagger | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = text_bytes(batch.column(1))
            for a, b in slices(offsets):
                part, own = raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                score, spans = np.zeros(b - a), [[] for _ in range(b - a)]
                if tagger is not None:
                    found = toxic_words(tagger, part, own)
                    score = document_scores(tagger, found)
                    shown = np.flatnonzero((found.chance >= 0.5) & (score[found.doc] >= 0.5))
                    chars = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)]) if len(shown) else None
                    for i, d in zip(shown.tolist(), found.doc[shown].tolist(), strict=True):
                        start, end = found.starts[i], found.ends[i]
                        spans[d].append({"start": int(chars[start] - chars[own[d]]), "length": int(chars[end] - chars[start])})
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), pa.array(score),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))),
                ], ["doc_id", "score", "spans"])
    return run


def toxic_spans(docs: DataFrame, labels: DataFrame, trainable: Column, per_label: int = 2000, max_chars: int = 20_000, name: Column | None = None) -> DataFrame:
    """Toxicity of every text: ``doc_id``, ``score`` from 0 to 1, and ``spans`` of toxic words in code points.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``toxic`` (0, 1 or null).
    The tagger learns from at most ``per_label`` documents of each label, those with the smallest
    hash of their id among the rows where ``trainable`` holds and the text has at most ``max_chars``
    characters. Every text is scored whole. The score is the probability that the text is toxic; spans
    are given where it is 0.5 or more, since other texts hold such words by chance.

    Null and empty texts and texts without any evidence score 0, and so does everything when the
    labels name no toxic or no clean document. A document with several labels counts as toxic if any
    says so. Repeated rows are each scored; a null doc_id is scored too. An empty table gives no rows.
    ``name``, a number made from the columns of ``docs``, takes the place of ``doc_id`` in the result.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    short = docs.where(trainable & (F.length("text") <= max_chars)).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ids = short.select("doc_id").join(known, "doc_id").distinct()
    first = [
        row
        for toxic in (0, 1)
        for row in ids.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label).collect()
    ]
    toxic = {r.doc_id: r.toxic for r in first}
    rows = sorted(short.where(F.col("doc_id").isin(list(toxic))).collect(), key=lambda r: (r.doc_id, r.text))
    tagger = train([r.text for r in rows], [toxic[r.doc_id] for r in rows])
    named = (F.col("doc_id") if name is None else name).cast("long").alias("doc_id")
    return docs.select(named, F.col("text").cast("string")).mapInArrow(_score(tagger), _SCORES)
