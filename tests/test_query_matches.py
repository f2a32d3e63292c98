import pyarrow as pa

from paperlake.functions.query_matches import Queries, match_numbers


def test_works_alike_give_one_row_of_numbers():
    """Two made-up requests for one text, which the terms 7 and 9 answer; the second wants works from 2001 on."""
    uses = pa.array([[{"id": 7, "weight": 1.0}], [{"id": 9, "weight": 0.5}]])
    terms = pa.table({"text": [3, 3], "field": [1, 2], "uses": uses})
    requests = pa.table({
        "text": [3, 3], "request_id": [10, 11], "year_from": pa.array([None, 2001], pa.int32()), "year_to": pa.nulls(2, pa.int32()),
        "want_source": pa.nulls(2, pa.string()), "want_field": pa.nulls(2, pa.string()),
    })
    entry = lambda *ids: [{"id": i, "value": 1.0} for i in ids]
    works = pa.record_batch({
        "year": pa.array([2000, 2000, 2001, 2001, 2001], pa.int32()), "source": ["a"] * 5, "primary_field": pa.nulls(5, pa.string()), "source_key": ["a"] * 5,
        "entries": pa.array([entry(7), entry(7, 9), entry(9), entry(8), entry(9)]),
    })
    rows = [row for batch in match_numbers([works.slice(0, 4), works.slice(4)], Queries(terms, requests)) for row in batch.to_pylist()]
    assert [(r["request_id"], r["year"], r["hits"]) for r in rows] == [(10, 2000, 2), (10, 2001, 2), (11, 2001, 2)]
