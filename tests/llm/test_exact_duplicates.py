import hashlib
import random

import numpy as np
import pytest

from paperlake.llm.exact_duplicates import chunk_ends, exact_duplicates


@pytest.mark.parametrize("id_bytes", [8, 0])
def test_groups_equal_brute_force(spark, id_bytes):
    """With identifiers of no bytes all chunks share one, so every text goes by its digests."""
    rng = random.Random(2)
    long = ["".join(rng.choice("abc é") for _ in range(9000)) for _ in range(3)]
    texts = [None, "", " ", "a", "A", "a ", "a", *long, *long, long[0][:-1], "x" + long[1], long[0] + long[1]]
    rows = [(i * 7 % 101, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, recipe string")
    groups = {}
    for i, t, _ in rows:
        groups.setdefault(t or "", []).append(i)
    got = {r.doc_id: tuple(r)[1:] for r in exact_duplicates(docs, id_bytes).collect()}
    assert got == {
        i: (max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
        for i, t, _ in rows
    }


def test_repeated_rows_null_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(3, "t"), (3, "t"), (1, "t"), (None, "t"), (None, "u")], schema)
    got = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()]
    assert sorted(got, key=str) == [(1, 3, 4, False), (3, 3, 4, True), (3, 3, 4, True), (None, 3, 4, False), (None, None, 1, True)]
    assert exact_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_chunks_follow_the_content():
    rng = np.random.default_rng(4)
    passage = rng.integers(97, 123, 60_000, dtype=np.uint8)
    shifted = np.concatenate([rng.integers(97, 123, 333, dtype=np.uint8), passage])
    plain = {passage[a:b].tobytes() for ends in chunk_ends(passage, np.array([0, len(passage)])) for a, b in zip([0, *ends], ends)}
    moved = {shifted[a:b].tobytes() for ends in chunk_ends(shifted, np.array([0, len(shifted)])) for a, b in zip([0, *ends], ends)}
    assert len(plain) > 10
    assert len(plain & moved) >= len(plain) - 2
    same = np.full(5000, 97, dtype=np.uint8)
    assert len(chunk_ends(same, np.array([0, 5000]))[0]) <= 10
