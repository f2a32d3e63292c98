"""Document quality from a linear-chain conditional random field over lines.

The field tags each line as good or bad. Its evidence is what a line is made of (letters, capitals,
symbols, lengths and repeats of words), and what the lines before and after it are made of. Only
documents carry labels, so lines take theirs from their document first. Where some lines of a bad
document look bad by themselves, its others that clearly look good are relabelled before the final fit. The score of a document is the mean probability
of its lines to be good, weighted by their length and put on the scale of the labels.

Forward and backward sums are prefix products of 2 x 2 matrices, taken by doubling. A text with a
million lines so costs about twenty passes over an array and no loop over its lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.llm.shingles import slices, text_bytes, word_hashes, word_spans

GOOD, BAD = 1, 0
#: Passes over the training lines, alone and then in their documents.
STEPS = (40, 100)
#: Upper edges of the bins of shares and of mean word lengths; lengths are binned by powers of two.
SHARES = np.array([0.0, 0.01, 0.03, 0.06, 0.1, 0.15, 0.22, 0.3, 0.45, 0.7])
WORD_LENGTHS = np.array([1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 9.0, 12.0, 20.0])
BINS = 16

_SCORES = "doc_id long, score double, bad_lines array<int>"
_KINDS = np.zeros((6, 256), dtype=bool)
for _byte in range(256):
    _letter = chr(_byte)
    _KINDS[:, _byte] = (
        _byte < 128 and _letter.isupper(), _byte < 128 and _letter.islower(), _byte < 128 and _letter.isdigit(),
        _letter in ".,;:'-?!()", _byte < 128 and not _letter.isalnum() and not _letter.isspace() and _letter not in ".,;:'-?()", _byte >= 128,
    )
_SPACE = np.array([b < 128 and chr(b).isspace() for b in range(256)])
KINDS = len(_KINDS) + 4


@dataclass
class LineTagger:
    """Trained weights; ``scale`` turns the mean of a document (as log odds) into those of its label."""

    weights: np.ndarray
    transitions: np.ndarray
    scale: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))


def line_features(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bins of every line's make-up and of its neighbours' (indexes of weights), lengths, and each text's first line.

    Lines end at line feeds and at the end of a text; an empty text is one empty line.
    """
    breaks = np.flatnonzero(raw == 10)
    ends = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
    first = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    starts = np.empty_like(ends)
    starts[1:] = ends[:-1] + 1
    starts[first[:-1]] = offsets[:-1]
    length = ends - starts

    def count(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[ends] - sums[starts]

    inside = ~_SPACE[raw]
    closing = inside.copy()
    closing[:-1] &= ~inside[1:]
    marked = closing & _KINDS[4][raw]
    word_starts, word_ends, _ = word_spans(raw, offsets)
    hashes = word_hashes(raw, word_starts, word_ends)
    repeated = np.zeros(len(raw), dtype=bool)
    repeated[word_starts[1:][hashes[1:] == hashes[:-1]]] = True
    visible, words = np.maximum(count(inside), 1), np.maximum(count(closing), 1)
    own = [np.searchsorted(SHARES, count(kind[raw]) / visible) for kind in _KINDS]
    own += [np.searchsorted(SHARES, count(flags) / words) for flags in (marked, repeated)]
    own.append(np.searchsorted(WORD_LENGTHS, count(inside) / words))
    own.append(np.minimum(np.ceil(np.log2(length + 1)).astype(np.int64), BINS - 2))
    own = np.stack(own, axis=1)
    none = np.full((1, KINDS), BINS - 1)
    before, after = np.concatenate([none, own[:-1]]), np.concatenate([own[1:], none])
    before[first[:-1]] = after[first[1:] - 1] = BINS - 1
    place = np.arange(3 * KINDS) * BINS
    return np.concatenate([own, before, after], axis=1) + place, length, first


def _scan(steps: np.ndarray, reach: int) -> np.ndarray:
    """Product of each matrix with the ``reach`` - 1 before it, up to a factor."""
    out, width = steps / steps.sum(axis=(1, 2), keepdims=True), 1
    while width < reach:
        out[width:] = out[:-width] @ out[width:]
        out /= out.sum(axis=(1, 2), keepdims=True)
        width *= 2
    return out


def line_marginals(tagger: LineTagger, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward probability of each line to be good, and of the tags of each line and the next (0 at a text's end)."""
    moves = np.exp(tagger.transitions)
    emit = np.ones((len(features), 2))
    emit[:, GOOD] = np.exp(np.clip(tagger.weights[features].sum(axis=1), -30, 30))
    reach = int(np.diff(first).max(initial=1))
    # A text's first line has the same sums whatever was before it, so products don't pass on anything between texts.
    ahead = moves * emit[:, None, :]
    ahead[first[:-1]] = emit[first[:-1], None, :]
    ahead = _scan(ahead, reach).sum(axis=1)
    last = first[1:] - 1
    back = np.ones((len(features), 2, 2))
    back[:-1] = (moves * emit[1:, None, :])
    back[last] = 1.0
    back = _scan(back[::-1].transpose(0, 2, 1), reach).sum(axis=1)[::-1]
    both = ahead * back
    joint = np.zeros((len(features), 2, 2))
    joint[:-1] = ahead[:-1, :, None] * moves * (emit[1:] * back[1:])[:, None, :]
    joint /= np.maximum(joint.sum(axis=(1, 2), keepdims=True), 1e-300)
    joint[last] = 0.0
    return both[:, GOOD] / both.sum(axis=1), joint


def _fit_field(features: np.ndarray, first: np.ndarray, tags: np.ndarray, steps: int) -> LineTagger:
    """Weights and transition scores that maximise the likelihood of tagged texts (Adam, full batches)."""
    size = 3 * KINDS * BINS
    theta = np.zeros(size + 4)
    slow, square = np.zeros_like(theta), np.zeros_like(theta)
    inner = np.ones(len(tags), dtype=bool)
    inner[first[1:] - 1] = False
    at = np.flatnonzero(inner)
    pairs = np.bincount(tags[at] * 2 + tags[at + 1], minlength=4).astype(float)
    for step in range(1, steps + 1):
        good, joint = line_marginals(LineTagger(theta[:size], theta[size:].reshape(2, 2)), features, first)
        error = np.repeat(tags - good, features.shape[1])
        slope = np.concatenate([np.bincount(features.ravel(), weights=error, minlength=size), pairs - joint.sum(axis=0).ravel()]) - 0.5 * theta
        slow, square = 0.9 * slow + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += 0.1 * (slow / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineTagger(theta[:size], theta[size:].reshape(2, 2))


def _means(good: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each text's mean over its lines, weighted by length, as log odds."""
    weight = length + 1.0
    mean = np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])
    mean = np.clip(mean, 1e-4, 1 - 1e-4)
    return np.log(mean / (1 - mean))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_scale(means: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Offset and slope of a logistic regression of the labels (Newton's method, slightly damped)."""
    inputs, theta = np.stack([np.ones(len(means)), means], axis=1), np.zeros(2)
    for _ in range(30):
        chance = _logistic(inputs @ theta)
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(2)
        theta = theta + np.linalg.solve(curve, inputs.T @ (labels - chance) - 0.1 * theta)
    return np.array([theta[0], max(theta[1], 0.0)])


def train(texts: list[str], quality: list[int]) -> LineTagger | None:
    """A tagger from labelled documents; None if either label is missing."""
    labels = np.array(quality, dtype=np.int64)
    if not len(labels) or labels.min() == labels.max():
        return None
    features, length, first = line_features(*text_bytes(pa.array(texts, pa.large_string())))
    doc = np.repeat(np.arange(len(labels)), np.diff(first))
    own, alone = features[:, :KINDS], np.arange(len(features) + 1)
    good = line_marginals(_fit_field(own, alone, labels[doc], STEPS[0]), own, alone)[0]
    mixed = (np.minimum.reduceat(good, first[:-1]) < 0.5)[doc]
    tagger = _fit_field(features, first, np.where(mixed & (good >= 0.9), GOOD, labels[doc]), STEPS[1])
    tagger.scale = _fit_scale(_means(line_marginals(tagger, features, first)[0], length, first), labels)
    return tagger


def _score(tagger: LineTagger | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = text_bytes(batch.column(1))
            for a, b in slices(offsets):
                score, bad = np.full(b - a, 0.5), pa.array([[]] * (b - a), pa.list_(pa.int32()))
                if tagger is not None:
                    features, length, first = line_features(raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                    good = line_marginals(tagger, features, first)[0]
                    score = _logistic(tagger.scale[0] + tagger.scale[1] * _means(good, length, first))
                    lines = np.flatnonzero(good < 0.5)
                    bounds = np.searchsorted(lines, first)
                    within = lines - np.repeat(first[:-1], np.diff(bounds))
                    bad = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(within, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(score), bad], ["doc_id", "score", "bad_lines"])
    return run


def line_quality(docs: DataFrame, labels: DataFrame, trainable: Column, per_label: int = 2000, max_chars: int = 20_000) -> DataFrame:
    """Quality of every text: ``doc_id``, ``score`` from 0 (bad) to 1, and ``bad_lines``, the numbers (from 0) of lines tagged bad.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``quality`` (0, 1 or null).
    The tagger learns from at most ``per_label`` documents of each label, those with the smallest
    hash of their id among the rows where ``trainable`` holds and the text has at most ``max_chars``
    characters. Every text is scored whole.

    Null and empty texts count as one empty line. Everything scores 0.5 when the labels name no good
    or no bad document. A document with several labels counts as bad if any says so. Repeated rows
    and rows with a null doc_id are each scored. An empty table gives no rows.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").cast("int").alias("quality"))
    short = docs.where(trainable & (F.length("text") <= max_chars)).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ids = short.select("doc_id").join(known, "doc_id").distinct()
    quality = {
        row.doc_id: row.quality
        for label in (BAD, GOOD)
        for row in ids.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label).collect()
    }
    rows = sorted(short.where(F.col("doc_id").isin(list(quality))).distinct().collect(), key=lambda r: (r.doc_id, r.text))
    tagger = train([r.text for r in rows], [quality[r.doc_id] for r in rows])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_score(tagger), _SCORES)
