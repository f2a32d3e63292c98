"""Word shingles of many texts at once, as numpy arrays inside Arrow tasks.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased. Words are hashed
by differences of one running polynomial sum over the whole batch, so the cost is a few passes
over the bytes, whatever the lengths of the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
WHITESPACE = b" \t\n\x0b\f\r"
SLICE_BYTES = 1 << 20

_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(WHITESPACE)] = True


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count - 1), modulo 2**64; the usual lengths are kept for the next slice."""
    if len(_POWERS.get(base, ())) >= count:
        return _POWERS[base][:count]
    out = np.full(max(count, SLICE_BYTES + 1), np.uint64(base))
    out[0] = 1
    np.multiply.accumulate(out, out=out)
    if count <= SLICE_BYTES + 1:
        _POWERS[base] = out
    return out[:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (the murmur finaliser)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its texts; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return (raw[offsets[0]:offsets[-1]], offsets - offsets[0]) if len(column) else (raw[:0], np.zeros(1, dtype=np.int64))


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES):
    """Ranges (first, end) of consecutive texts that hold about ``limit`` bytes; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, min(end, n)
        first = end


def word_spans(raw: np.ndarray, offsets: np.ndarray, between: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the index of its first word (n + 1 values).

    ``between`` says of each byte value whether it stands between words.
    """
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~between[raw]
    step = np.diff(inside)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    cuts = np.unique(cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]) if len(cuts) else cuts
    if len(cuts):  # a text that ends in a word right before one that begins with a word
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, offsets)


def running_hash(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums over the bytes, and the inverse powers that shift a difference to its start."""
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * powers(BASE, len(raw)), out=sums[1:])
    return sums, powers(INVERSE, len(raw) + 1)


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums, inverse = running_hash(raw)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word shingles and the index of each text's first one (n + 1 values).

    A text with fewer words has its whole word sequence as its one shingle; one without words has none.
    """
    counts = np.diff(first)
    n_shingles = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    bounds = np.concatenate([[0], np.cumsum(n_shingles)])
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    rolled = np.zeros(len(words), dtype=np.uint64)
    for k in range(size):
        rolled *= np.uint64(BASE)
        rolled += padded[k:k + len(words)]
    begins = np.zeros(len(words), dtype=bool)
    ends = first[1:][counts >= size] - size + 1
    step = np.zeros(len(words) + 1, dtype=np.int8)
    np.add.at(step, first[:-1][counts >= size], 1)
    np.add.at(step, ends, -1)
    begins |= np.cumsum(step[:-1], dtype=np.int8) > 0
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        a, b, value = first[i], first[i + 1], 0
        for k in range(size):
            value = (value * BASE + (int(words[a + k]) if a + k < b else 0)) % (1 << 64)
        rolled[a], begins[a] = value, True
    return mix(rolled[begins]), bounds


def sorted_sets(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, end to end, and the new bounds."""
    hashes = hashes.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        hashes[a:b].sort()
    keep = np.ones(len(hashes), dtype=bool)
    keep[1:] = hashes[1:] != hashes[:-1]
    keep[bounds[:-1][np.diff(bounds) > 0]] = True
    return hashes[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def shingle_sets(column: pa.Array, size: int):
    """For slices of a string column: index of the first text, all texts' distinct shingle hashes end to end, bounds."""
    raw, offsets = text_bytes(column)
    for first, end in slices(offsets):
        part, own = raw[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        starts, ends, words = word_spans(part, own)
        yield first, *sorted_sets(*shingle_hashes(word_hashes(part, starts, ends), words, size))
