import pytest

from paperlake.llm.mixing import mix_sources, place_documents, source_targets


def filled(sizes, weights, most):
    """Water filling by repeated sharing, as a plain loop."""
    total, target, free = sum(sizes.values()), {}, set(sizes)
    while free:
        level = (total - sum(target.values())) / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > most * sizes[s]}
        if not over:
            return target | {s: level * weights[s] for s in free}
        target |= {s: most * sizes[s] for s in over}
        free -= over
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 1000, "b": 10, "c": 10, None: 40}, {"a": 10, "b": 20, "c": 30}, {"a": 900, "b": 0, "c": 1, "d": 700, "e": 5},
])
def test_targets_equal_repeated_sharing(spark, sizes):
    weights = {s: i % 3 + 1.0 for i, s in enumerate(sizes)}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    schedules = spark.createDataFrame([(s, w, w) for s, w in weights.items()], "source string, from_weight double, to_weight double")
    got = {r.source: r.target for r in source_targets(table, schedules, 3).collect()}
    assert got == pytest.approx(filled(sizes, weights, 3))


def test_documents_follow_their_schedules(spark):
    words = lambda n: " ".join(["w"] * n)
    rows = [(i, "fade" if i % 3 else "grow", words(i % 7 + 1), "clash") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target string")
    schedules = spark.createDataFrame([("fade", 2.0, 0.0), ("grow", 0.0, 2.0)], "source string, from_weight double, to_weight double")
    placed = {r.doc_id: r for r in place_documents(docs, schedules, carry=True).collect()}
    out = [placed[r.doc_id] for r in mix_sources(docs, schedules).collect()]
    assert [r.doc_id for r in out] == [r.doc_id for r in mix_sources(docs.repartition(7), schedules).collect()]
    assert len(out) == 900 and {r.document.target for r in out} == {"clash"}
    size = {i: len(t.split()) for i, _, t, _ in rows}
    for source in ("fade", "grow"):
        own = [r for r in out if r.document.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 7
        assert all(r.size == size[r.doc_id] and r.taken == r.size * len(r.positions) <= 3 * r.size for r in own)
        early = sum(r.size for r in own for p in r.positions if p < 0.5) / own[0].target
        assert early == pytest.approx(0.75 if source == "fade" else 0.25, abs=0.03)
    firsts = [r.positions[0] for r in out if r.positions]
    assert firsts == sorted(firsts) and 0 <= firsts[0] and max(p for r in out for p in r.positions) <= 1


def test_odd_rows(spark):
    """A no-break space does not part words."""
    schema = "doc_id long, source string, text string"
    docs = spark.createDataFrame([(1, None, "a b"), (2, None, None), (3, "x", ""), (None, "x", "a\u00a0b c"), (5, "x", "a b"), (5, "x", "a b"), (6, "unplanned", "a")], schema)
    schedules = spark.createDataFrame([(None, 1.0, 1.0), ("x", 1.0, 1.0)], "source string, from_weight double, to_weight double")
    out = mix_sources(docs, schedules).collect()
    assert sorted((r.doc_id or 0, r.size, r.source_size) for r in out) == [(0, 2, 6), (1, 2, 2), (2, 0, 2), (3, 0, 6), (5, 2, 6), (5, 2, 6), (6, 1, 1)]
    assert [r.target for r in out if r.doc_id == 6] == [0.0]
    assert mix_sources(docs.limit(0), schedules).count() == 0
