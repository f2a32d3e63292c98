import itertools
import random

import pytest

from paperlake.llm import near_duplicates as module
from paperlake.llm.near_duplicates import near_duplicates
from paperlake.operators.components import connected_components


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, percent=80):
    sets = {i: shingles(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * len(x & y) >= percent * len(x | y):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def made_up_rows(seed=1):
    """Texts invented for the test: random words, copies with a varying number of changed words, odd cases."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    texts = [None, "", " \t\n", "one", "ONE", "two words", "Two  words", "ÉCOLE a b c d", "école a b c d"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([6, 40, 150]))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block_shingles", [2_000_000, 300])
def test_components_equal_brute_force(spark, block_shingles):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, key string, keys int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, 4, block_shingles=block_shingles).collect()}
    assert got == brute_force(rows, 4)


def test_components_equal_brute_force_with_keys_over_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_SKETCHES", 3)
    rows = made_up_rows(2)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()}
    assert got == brute_force(rows, 4)


def test_texts_of_one_template_are_no_candidates(spark, monkeypatch):
    """Made-up pages that share a third of their shingles, as those of one site do, and one near copy."""
    found = []
    monkeypatch.setattr(module, "connected_components", lambda edges: found.append(edges.count()) or connected_components(edges))
    rng = random.Random(4)
    frame = [str(rng.random()) for _ in range(100)]
    texts = [[*frame, *(str(rng.random()) for _ in range(100))] for _ in range(1500)]
    texts.append([*texts[7][:-3], "a", "b", "c"])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [tuple(r) for r in near_duplicates(docs).where("not kept").select("doc_id", "component_id").collect()] == [(1500, 7)]
    assert found == [1, 1]


def test_repeated_rows_null_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(5, "a b c d e f"), (5, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f")], schema)
    got = sorted(near_duplicates(docs).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in got] == [(2, 2, True), (5, 2, False), (5, 2, False), (None, None, True)]
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_components_of_long_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    hub = [(7, i) for i in range(200, 300)]
    edges = spark.createDataFrame([*chain, *hub, (50, 50), (None, 3)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(100, 141), 100), **dict.fromkeys([7, *range(200, 300)], 7)}
