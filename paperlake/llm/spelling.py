"""Groups spelling variants: words that one inserted, deleted or replaced letter turns into each other.

The vocabulary is an acceptor: a minimal automaton that accepts its words. Composed with a transducer
that makes one edit, and with itself again, it accepts all pairs of near words. Two near words share
the first or the last half of the longer one, so the work is dealt out by initial state: the state
that the acceptor is in after such a half, read forwards or backwards. Each task builds and composes
the part of the acceptor that lies behind its initial states.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.session import stored

#: Letters that make up words: ASCII and Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTIAL = "word string, n_near long, near_n long, near string"


class Acceptor:
    """A minimal automaton for the words of one initial state, and its composition with one edit."""

    def __init__(self, words: list[str]):
        self.register: dict[tuple, int] = {}
        self.final: list[bool] = []
        self.arcs: list[dict[str, int]] = []
        self.accepted: list[int] = []
        self.shared: dict[tuple[int, int], list[str]] = {}
        self.pairs: dict[int, list[tuple[str, str]]] = {}
        self.initial = self._state(words, 0)

    def _state(self, words: list[str], at: int) -> int:
        """The state that accepts what sorted, distinct ``words`` have from position ``at``."""
        final = len(words[0]) == at
        arcs = {letter: self._state(list(own), at + 1) for letter, own in groupby(words[final:], key=lambda w: w[at])}
        key = (final, *arcs.items())
        if key not in self.register:
            self.register[key] = len(self.arcs)
            self.final.append(final)
            self.arcs.append(arcs)
            self.accepted.append(final + sum(self.accepted[x] for x in arcs.values()))
        return self.register[key]

    def common(self, x: int, y: int) -> list[str]:
        """What both states accept."""
        key = (x, y) if x < y else (y, x)
        if key not in self.shared:
            left, right = self.arcs[x], self.arcs[y]
            found = [""] if self.final[x] and self.final[y] else []
            for letter in left.keys() & right.keys():
                found += [letter + rest for rest in self.common(left[letter], right[letter])]
            self.shared[key] = found
        return self.shared[key]

    def near(self, x: int) -> list[tuple[str, str]]:
        """Pairs that the state accepts with exactly one edit between them, at their first difference."""
        if self.accepted[x] < 2:
            return []
        if x not in self.pairs:
            found, arcs = [], list(self.arcs[x].items())
            for k, (a, after_a) in enumerate(arcs):
                found += [(a + u, a + v) for u, v in self.near(after_a)]
                found += [(a + rest, b + rest) for b, after_b in arcs[k + 1:] for rest in self.common(after_a, after_b)]
                found += [(a + rest, rest) for rest in self.common(after_a, x) if a + rest[:1] != rest[:1] * 2]
            self.pairs[x] = found
        return self.pairs[x]


def near_pairs(words: list[str]) -> Iterator[tuple[str, str]]:
    """All pairs of distinct ``words`` that differ by exactly one edit."""
    start = len(commonprefix([min(words), max(words)]))
    turned = [w[start:][::-1] for w in words]
    end = len(commonprefix([min(turned), max(turned)]))
    cut = {w[start:len(w) - end]: w for w in words}
    acceptor = Acceptor(sorted(cut))
    for u, v in acceptor.near(acceptor.initial):
        yield cut[u], cut[v]


def _near_words(backwards: bool, half: str, words: dict[str, int]) -> dict[str, list]:
    """Per word: number of near words, and the best of them as (-count, word).

    A pair counts where its half is the first one of the longer word or, failing that, the last one.
    """
    found: dict[str, list] = {}
    for u, v in near_pairs(list(words)):
        longest = max(len(u), len(v))
        middle = longest // 2
        if len(half) != (longest - middle if backwards else middle) or (backwards and u[:middle] == v[:middle]):
            continue
        for word, near in ((u, v), (v, u)):
            own = found.setdefault(word, [0, (0, "")])
            own[0] += 1
            own[1] = min(own[1], (-words[near], near))
    return found


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each initial state; rows come sorted by it."""
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 1_000_000))
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    out: list[tuple] = []

    def written() -> pa.RecordBatch:
        columns = list(zip(*out, strict=True)) or [()] * 4
        types = (pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["word", "n_near", "near_n", "near"])

    for (backwards, half), own in groupby(rows, key=lambda r: r[:2]):
        words = {word: n for _, _, word, n in own}
        if len(words) > 1:
            out += [(word, count, -best[0], best[1]) for word, (count, best) in _near_words(backwards, half, words).items()]
        if len(out) >= 10_000:
            yield written()
            out.clear()
    yield written()


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each ``word`` with near ones: their number ``n_near``, and the one with the largest ``n`` as ``near``, ``near_n``."""
    length = F.length("word")
    half = lambda longest: (F.floor(longest / 2)).cast("int")
    first = lambda longest: F.struct(F.lit(False).alias("backwards"), F.substr("word", F.lit(1), half(longest)).alias("half"))
    last = lambda longest: F.struct(F.lit(True).alias("backwards"), F.right(F.col("word"), longest - half(longest)).alias("half"))
    # A word is the longer one of a pair, or as long, or one letter shorter.
    halves = F.array_distinct(F.array(first(length), first(length + 1), last(length), last(length + 1)))
    dealt = vocabulary.select(F.inline(halves), "word", "n").repartition("backwards", "half").sortWithinPartitions("backwards", "half")
    found = dealt.mapInArrow(_compose, _PARTIAL)
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("near"))).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.near", (-F.col("best.rank")).alias("near_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last word that each ``word`` leads to by its ``form``: columns ``word`` and ``root``.

    Forms lead to ever more frequent words, so they never run in a circle. Each round doubles the steps taken.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = stored(steps.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        steps = further.select("word", "root")
        if further.where("_moved").isEmpty():
            return steps


def text_words(docs: DataFrame) -> DataFrame:
    """All words of all texts, one row per occurrence: ``doc_id`` and ``word``, with A-Z lower-cased.

    A word is a longest run of ASCII or Latin-1 letters. Null and empty texts have none.
    """
    lowered = F.translate(F.col("text").cast("string"), _UPPER, _LOWER)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(f"([{LETTERS}]+)"), F.lit(1))).alias("word"))


def spelling_variants(words: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """The vocabulary of ``words`` (a column ``word``, one row per occurrence) with the usual form of each word.

    Words of at least ``least_letters`` letters and ``least_count`` occurrences (``n``) count. ``n_near``
    is the number of near words. ``form`` is the near word with the largest count (ties: the first in
    code-point order) if it is at least ``ratio`` times as frequent, and ``form_n`` its count; both are
    null otherwise. ``root`` is where the forms lead in the end, the word itself without a form.

    Null words are left out, and other columns don't matter. No words give an empty table. Words that
    share half of their letters must fit into a task.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent")
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= least_count))
    usual: Column = F.col("near_n") >= ratio * F.col("n")
    known = stored(vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("near_n")).alias("form_n"),
    ))
    roots = follow_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
