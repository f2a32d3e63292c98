"""How well works match many queries at once, worked out inside each work's row.

A row holds the work's terms that any query asks for, each with its weight there. ``Queries`` has, for each of these
terms, the query terms that it answers. So the matches of a work are found and scored without any other row, and
only what is asked for leaves the task: all matches, their numbers, or the best of each request.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

#: Weights that are dealt to query terms at a time.
STRETCH = 1 << 18
#: Matches that are gathered before those that can't be among the best are dropped.
GATHERED = 1 << 21
#: What the filters of requests look at; ``source_key`` is the source in lower case.
CELL = ("year", "source", "primary_field", "source_key")
SORTED_BY = ("year", "citation_count", "pagerank")


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy()


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where one of the keys differs from the place before."""
    if not len(keys[0]):
        return np.zeros(0, dtype=np.int64)
    changed = np.zeros(len(keys[0]), dtype=bool)
    changed[0] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def _spread(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``begin`` up to ``begin + length`` of each pair, one after the other."""
    return np.repeat(begins - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


class Queries:
    """Query terms with the index terms that answer them, and the requests of each query text.

    ``terms`` has a row per ``text``, ``field`` and query term with its ``uses`` (index term ``id`` and ``weight``);
    ``requests`` a row per request with its ``text``. Texts and index terms are numbers.
    """

    def __init__(self, terms: pa.Table, requests: pa.Table) -> None:
        terms = terms.sort_by([("text", "ascending"), ("field", "ascending")])
        self.requests = requests.sort_by([("text", "ascending"), ("request_id", "ascending")]).combine_chunks()
        asked = _column(self.requests, "text")
        first = _starts(asked)
        self.begins, self.numbers = first, np.diff(np.append(first, len(asked)))
        self.text = np.searchsorted(asked[first], _column(terms, "text")).astype(np.int32)
        self.field = _column(terms, "field").astype(np.int8)
        uses = terms["uses"].combine_chunks()
        lengths, flat = pc.list_value_length(uses).to_numpy(zero_copy_only=False), uses.flatten()
        ids = flat.field("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        first = _starts(ids[order])
        self.ids, self.ends = ids[order][first], np.append(first, len(ids))
        self.term = np.repeat(np.arange(len(lengths)), lengths)[order]
        self.weight = flat.field("weight").to_numpy()[order]

    def scored(self, entries: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Matches as row numbers, request numbers and scores, rows ascending.

        Of the index terms that answer a query term the best counts; a field's terms are summed up, and the best field wins.
        """
        sizes, flat = pc.list_value_length(entries).to_numpy(zero_copy_only=False), entries.flatten()
        ids, values = flat.field("id").to_numpy(), flat.field("value").to_numpy()
        at = np.minimum(np.searchsorted(self.ids, ids), max(len(self.ids) - 1, 0))
        known = np.flatnonzero(self.ids[at] == ids) if len(self.ids) else np.zeros(0, dtype=np.int64)
        rows, at, values = np.repeat(np.arange(len(sizes)), sizes)[known], at[known], values[known]
        numbers = self.ends[at + 1] - self.ends[at]
        row_starts = np.append(_starts(rows), len(rows))
        done = np.append(0, np.cumsum(numbers))[row_starts]
        begin = 0
        while begin < len(row_starts) - 1:
            end = max(begin + 1, int(np.searchsorted(done, done[begin] + STRETCH, "right")) - 1)
            part = slice(row_starts[begin], row_starts[end])
            yield self._scored(rows[part], self.ends[at[part]], numbers[part], values[part])
            begin = end

    def _scored(self, rows, begins, numbers, values) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        uses, bits = _spread(begins, numbers), len(self.text).bit_length()
        key = np.repeat(rows << bits, numbers) + self.term[uses]
        score = np.repeat(values, numbers) * self.weight[uses]
        order = np.argsort(key, kind="stable")
        key, score = key[order], score[order]
        first = _starts(key)
        if len(first) < len(key):
            key, score = key[first], np.maximum.reduceat(score, first)
        row, term = key >> bits, key & ((1 << bits) - 1)
        text, field = self.text[term], self.field[term]
        first = _starts(row, text, field)
        score, row, text = np.add.reduceat(score, first), row[first], text[first]
        first = _starts(row, text)
        score, row, text = np.maximum.reduceat(score, first), row[first], text[first]
        asked = self.numbers[text]
        return np.repeat(row, asked), _spread(self.begins[text], asked), np.repeat(score, asked)


def all_matches(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[pa.RecordBatch]:
    """Every match with its score, from columns ``work_id`` and ``entries``."""
    ids = queries.requests["request_id"].combine_chunks()
    for batch in batches:
        for row, request, score in queries.scored(batch["entries"]):
            yield pa.record_batch([ids.take(pa.array(request)), batch["work_id"].take(pa.array(row)), pa.array(score)], ["request_id", "work_id", "score"])


class _Filters:
    """Which requests accept works of a year, source and field."""

    def __init__(self, requests: pa.Table) -> None:
        bound = lambda name, none: pc.fill_null(requests[name].cast(pa.float64()), none).to_numpy()
        self.year_from, self.year_to = bound("year_from", -np.inf), bound("year_to", np.inf)
        self.any_year = pc.and_(pc.is_null(requests["year_from"]), pc.is_null(requests["year_to"])).to_numpy()
        self.source, self.field = requests["want_source"], requests["want_field"]

    def accept(self, year: int | None, field: str | None, source: str | None) -> np.ndarray:
        fits = self.any_year if year is None else (self.year_from <= year) & (year <= self.year_to)
        for wanted, value in ((self.source, source), (self.field, field)):
            same = pc.equal(wanted, pa.scalar(value, wanted.type))
            fits = fits & pc.or_(pc.is_null(wanted), pc.fill_null(same, False)).to_numpy()
        return fits


def _accepted(batches, queries: Queries):
    """Matches that the requests' filters accept, by stretches of works with one year, source and field."""
    filters, last, accepts = _Filters(queries.requests), None, None
    for batch in batches:
        cells = list(zip(*(batch[name].to_pylist() for name in CELL), strict=True))
        edges = [0, *(i for i in range(1, len(cells)) if cells[i] != cells[i - 1]), len(cells)]
        for begin, end in zip(edges, edges[1:], strict=False):
            if begin == end:
                continue
            if accepts is None or cells[begin] != last:
                last = cells[begin]
                accepts = filters.accept(last[0], *last[2:])
            part = batch.slice(begin, end - begin)
            for row, request, score in queries.scored(part["entries"]):
                kept = np.flatnonzero(accepts[request])
                yield last, part, row[kept], request[kept], score[kept]


def match_numbers(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[pa.RecordBatch]:
    """Per request, year, source and field, how many works match; works that agree in these should be neighbours."""
    ids, numbers, cell = queries.requests["request_id"].combine_chunks(), np.zeros(len(queries.requests), dtype=np.int64), None

    def counted() -> pa.RecordBatch:
        found = np.flatnonzero(numbers)
        of_cell = [pa.repeat(pa.scalar(v, t), len(found)) for v, t in zip(cell[:3], (pa.int32(), pa.string(), pa.string()), strict=True)]
        return pa.record_batch([ids.take(pa.array(found)), *of_cell, pa.array(numbers[found])], ["request_id", "year", "source", "primary_field", "hits"])

    for current, _, _, request, _ in _accepted(batches, queries):
        if cell is not None and current != cell:
            yield counted()
            numbers[:] = 0
        cell = current
        numbers += np.bincount(request, minlength=len(numbers))
    if cell is not None:
        yield counted()


def best_matches(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[pa.RecordBatch]:
    """The first ``last`` matches of each request in its order, and a row without a work that has the number of all."""
    requests = queries.requests
    ids, last = requests["request_id"].combine_chunks(), _column(requests, "last")
    order = pc.fill_null(pc.index_in(requests["sort_by"], pa.array(["year", "citations", "pagerank"])), -1).to_numpy() + 1
    totals = np.zeros(len(requests), dtype=np.int64)
    least = np.full((2, len(requests)), -np.inf)
    works, n_works, limit = [], 0, GATHERED
    kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))]

    def best() -> tuple[np.ndarray, ...]:
        work, request, value, score = (np.concatenate(parts) for parts in zip(*kept, strict=True))
        by_id = pc.rank(pa.chunked_array(works, pa.string()), "ascending", tiebreaker="first").to_numpy().astype(np.int64) if works else work
        at = np.lexsort((by_id[work], -score, -value, request))
        begins = _starts(request[at])
        place = np.arange(len(at)) - np.repeat(begins, np.diff(np.append(begins, len(at))))
        full = at[place == last[request[at]] - 1]
        least[:, request[full]] = value[full], score[full]
        at = at[place < last[request[at]]]
        return work[at], request[at], value[at], score[at]

    seen = None
    for _, part, row, request, score in _accepted(batches, queries):
        if part is not seen:
            seen, first = part, n_works
            works.append(part["work_id"])
            n_works += len(part)
            values = np.stack([np.zeros(len(part)), *(pc.fill_null(part[name].cast(pa.float64()), -np.inf).to_numpy(zero_copy_only=False) for name in SORTED_BY)])
        totals += np.bincount(request, minlength=len(totals))
        value = values[order[request], row]
        good = np.flatnonzero((value > least[0, request]) | ((value == least[0, request]) & (score >= least[1, request])))
        kept.append((first + row[good], request[good], value[good], score[good]))
        if sum(len(k[0]) for k in kept[1:]) > limit:
            kept = [best()]
            limit = max(GATHERED, len(kept[0][0]))
    names = ["request_id", "work_id", "score", "hits"]
    found = np.flatnonzero(totals)
    yield pa.record_batch([ids.take(pa.array(found)), pa.nulls(len(found), pa.string()), pa.nulls(len(found), pa.float64()), pa.array(totals[found])], names)
    if n_works:
        work, request, _, score = best()
        yield pa.record_batch([
            ids.take(pa.array(request)), pa.chunked_array(works).combine_chunks().take(pa.array(work)), pa.array(score), pa.nulls(len(work), pa.int64()),
        ], names)


# Ship this module's code with the functions, so executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
