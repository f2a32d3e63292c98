import pytest
from pyspark.sql import functions as F

from paperlake.operators import graph


def _graph(spark, nodes, edges):
    works = spark.createDataFrame([(str(n),) for n in nodes], "work_id string")
    e = spark.createDataFrame([(str(a), str(b)) for a, b in edges], "citing_work_id string, cited_work_id string")
    return works, e


FIVE = [(1, 2), (1, 3), (2, 3), (4, 3), (5, 4)]


def test_pagerank_three_rounds(spark):
    works, edges = _graph(spark, [1, 2, 3, 4, 5], FIVE)
    got = {r.work_id: r.pagerank for r in graph.pagerank(works, edges, max_iter=3).collect()}
    want = {"1": 0.527218, "2": 0.751285, "3": 2.218927, "4": 0.975353, "5": 0.527218}
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)
    assert sum(got.values()) == pytest.approx(5.0)


def test_pagerank_without_edges_is_one(spark):
    works, edges = _graph(spark, [1, 2, 3], [])
    assert {round(r.pagerank, 9) for r in graph.pagerank(works, edges).collect()} == {1.0}


def test_label_propagation_pair_swaps(spark):
    a, b = "aaaaaaaaaaaaaaaa", "bbbbbbbbbbbbbbbb"
    works, edges = _graph(spark, [a, b], [(a, b)])
    la, lb = int(a[:15], 16), int(b[:15], 16)
    odd = {r.work_id: r.community_id for r in graph.label_propagation(works, edges, 3).collect()}
    even = {r.work_id: r.community_id for r in graph.label_propagation(works, edges, 4).collect()}
    assert odd == {a: lb, b: la}
    assert even == {a: la, b: lb}


def test_label_propagation_ties_go_to_smallest(spark):
    # c is cited by a and b, whose labels differ: one vote each, the smaller wins.
    a, b, c = "1000000000000000", "2000000000000000", "3000000000000000"
    works, edges = _graph(spark, [a, b, c], [(a, c), (b, c)])
    got = {r.work_id: r.community_id for r in graph.label_propagation(works, edges, 1).collect()}
    assert got[c] == int(a[:15], 16)


def test_isolated_work_keeps_label(spark):
    works, edges = _graph(spark, ["abcdef0123456789"], [])
    got = graph.label_propagation(works, edges, 2).first()
    assert got.community_id == int("abcdef012345678", 16)


def test_graph_stats_example(spark):
    works, edges = _graph(spark, [1, 2, 3, 4, 5], FIVE)
    metrics = works.withColumn("community_id", F.lit(1).cast("bigint"))
    row = graph.graph_stats(works, edges, metrics).first()
    assert (row.nodes, row.edges, row.communities, row.mean_degree, row.density) == (5, 5, 1, 2.0, 0.25)


def test_graph_stats_single_and_empty(spark):
    works, edges = _graph(spark, [1], [])
    metrics = works.withColumn("community_id", F.lit(None).cast("bigint"))
    row = graph.graph_stats(works, edges, metrics).first()
    assert (row.nodes, row.mean_degree, row.density) == (1, 0.0, 0.0)
    works, edges = _graph(spark, [], [])
    row = graph.graph_stats(works, edges, metrics.limit(0)).first()
    assert (row.nodes, row.edges, row.mean_degree, row.density) == (0, 0, 0.0, 0.0)


def _requests(spark, rows):
    schema = ("request_id bigint, kind string, work_id string, target_work_id string, hops int, "
              "max_nodes int, direction string, year_from int, year_to int, max_depth int")
    return spark.createDataFrame(rows, schema)


def test_citation_path_example(spark):
    works, edges = _graph(spark, [1, 2, 3, 4, 5], FIVE)
    works = works.withColumns({"title": F.lit("t"), "year": F.lit(2020)})
    reqs = _requests(spark, [
        (1, "path", "1", "5", None, None, None, None, None, None),
        (2, "path", "1", "5", None, None, None, None, None, 2),
        (3, "path", "2", "2", None, None, None, None, None, None),
        (4, "path", "1", "9", None, None, None, None, None, None),
        (5, "path", "1", "5", None, None, None, None, None, 11),
    ])
    rows = graph.citation_path(works, edges, reqs).orderBy("request_id", "step").collect()
    one = [r.work_id for r in rows if r.request_id == 1]
    assert one == ["1", "3", "4", "5"]
    assert all(r.length == 3 and r.found for r in rows if r.request_id == 1)
    two = [r for r in rows if r.request_id == 2]
    assert len(two) == 1 and two[0].found is False and two[0].work_id is None
    three = [r for r in rows if r.request_id == 3]
    assert [(r.length, r.step, r.work_id) for r in three] == [(0, 0, "2")]
    assert [r.found for r in rows if r.request_id == 4] == [False]
    assert not [r for r in rows if r.request_id == 5]


def test_citation_path_prefers_smallest_sequence(spark):
    # Two shortest paths a-b-d and a-c-d: the smaller sequence goes through b.
    works, edges = _graph(spark, ["a", "b", "c", "d"], [("a", "c"), ("c", "d"), ("a", "b"), ("d", "b")])
    works = works.withColumns({"title": F.lit(None).cast("string"), "year": F.lit(None).cast("int")})
    reqs = _requests(spark, [(1, "path", "a", "d", None, None, None, None, None, 3)])
    rows = graph.citation_path(works, edges, reqs).orderBy("step").collect()
    assert [r.work_id for r in rows] == ["a", "b", "d"]


def test_neighborhood_directions_and_cap(spark):
    works, edges = _graph(spark, [1, 2, 3, 4, 5], FIVE)
    works = works.withColumn("year", F.lit(2020))
    metrics = graph.work_metrics(works, edges)
    reqs = _requests(spark, [
        (1, "neighborhood", "3", None, 1, None, "citing", None, None, None),
        (2, "neighborhood", "3", None, 2, None, "both", None, None, None),
        (3, "neighborhood", "1", None, 1, None, "cited", None, None, None),
        (4, "neighborhood", "1", None, 5, None, "both", None, None, None),
        (5, "neighborhood", "9", None, 1, None, "both", None, None, None),
    ])
    rows = graph.citation_neighborhood(works, metrics, edges, reqs).collect()
    by = {}
    for r in rows:
        by.setdefault(r.request_id, {})[r.work_id] = r
    assert set(by[1]) == {"1", "2", "3", "4"}
    assert by[1]["1"].out_edges == ["3"] and by[1]["3"].hop == 0
    assert by[1]["1"].edge_count == 3 and by[1]["1"].node_count == 4
    assert set(by[2]) == {"1", "2", "3", "4", "5"}
    assert by[2]["5"].hop == 2 and by[2]["5"].out_edges == ["4"]
    # Hop 1 -> hop 1 edges (1 -> 2) are not traversed.
    assert by[2]["1"].out_edges == ["3"]
    assert set(by[3]) == {"1", "2", "3"} and by[3]["1"].out_edges == ["2", "3"]
    assert 4 not in by and 5 not in by


def test_neighborhood_stops_once_it_has_found_enough(spark):
    # A hub with 12 neighbours, each with a neighbour of its own: ten works are kept, all within one hop.
    edges = [("hub", f"a{i:02}") for i in range(12)] + [(f"a{i:02}", f"b{i:02}") for i in range(12)]
    works, edges = _graph(spark, ["hub", *(f"{c}{i:02}" for c in "ab" for i in range(12))], edges)
    metrics = works.withColumn("pagerank", F.lit(1.0))
    reqs = _requests(spark, [
        (1, "neighborhood", "hub", None, 3, 10, "both", None, None, None), (2, "neighborhood", "hub", None, 3, 13, "both", None, None, None),
        (3, "neighborhood", "hub", None, 2, 25, "both", None, None, None),
    ])
    by = {}
    for r in graph.citation_neighborhood(works.withColumn("year", F.lit(2020)), metrics, edges, reqs).collect():
        by.setdefault(r.request_id, []).append(r)
    assert sorted(r.work_id for r in by[1]) == [*(f"a{i:02}" for i in range(9)), "hub"]
    assert all(r.truncated and r.edge_count == 9 for r in by[1])
    assert len(by[2]) == 13 and all(r.truncated for r in by[2])
    assert len(by[3]) == 25 and not any(r.truncated for r in by[3])


def test_labels_do_not_depend_on_how_a_hubs_votes_are_dealt(spark):
    nodes = [f"{i:016x}" for i in range(1 << 60, (1 << 60) + 40 * (1 << 8), 1 << 8)]
    edges = [(n, nodes[0]) for n in nodes[1:]] + list(zip(nodes[1:20], nodes[2:21], strict=True))
    works, edges = _graph(spark, nodes, edges)
    for rounds in (1, 3):
        whole, dealt = ({r.work_id: r.community_id for r in graph.label_propagation(works, edges, rounds, n).collect()} for n in (10_000, 3))
        assert whole == dealt and len(whole) == 40


def test_citation_paths_equal_brute_force(spark):
    import itertools
    import random

    rng = random.Random(4)
    nodes = [f"n{i:02}" for i in range(30)]
    edges = {tuple(rng.choices(nodes, k=2)) for _ in range(38)}
    near = {n: {b for a, b in edges | {(b, a) for a, b in edges} if a == n} for n in nodes}
    asked = [(i, a, b, 1 + i % 7) for i, (a, b) in enumerate(itertools.islice(itertools.product(nodes, nodes), 0, 900, 7))]

    def shortest(a, b, limit):
        paths, seen = [(a,)], {a}
        for _ in range(limit + 1):
            ends = [p for p in paths if p[-1] == b]
            if ends:
                return min(ends)
            paths = [(*p, n) for p in paths for n in near[p[-1]] if n not in seen]
            seen |= {p[-1] for p in paths}
        return None

    works, e = _graph(spark, nodes, edges)
    works = works.withColumns({"title": F.lit("t"), "year": F.lit(2020)})
    got = {}
    for r in graph.citation_path(works, e, _requests(spark, [(i, "path", a, b, None, None, None, None, None, d) for i, a, b, d in asked])).orderBy("request_id", "step").collect():
        got.setdefault(r.request_id, []).append(r.work_id)
    want = {i: list(shortest(a, b, d) or [None]) for i, a, b, d in asked}
    assert got == want
    assert {len(p) for p in want.values()} >= {1, 2, 3, 4, 5}


def test_lookups_communities_and_seeds(spark):
    works = spark.createDataFrame([(f"w{i:02}", f"T{i}", 2000 + i, "arxiv", "cs") for i in range(14)], "work_id string, title string, year int, source string, primary_field string")
    metrics = spark.createDataFrame([(f"w{i:02}", float(i // 2), 7 if i < 12 else 8, i) for i in range(13)], "work_id string, pagerank double, community_id long, citation_count long")
    ids = spark.createDataFrame([("w13",), ("w03",), ("w03",), ("unknown",)], "work_id string")
    assert sorted(tuple(r) for r in graph.lookup_works(works, metrics, ids).collect()) == [
        ("w03", "T3", 2003, "arxiv", "cs", 1.0, 3, 7), ("w13", "T13", 2013, "arxiv", "cs", 0.0, 0, None),
    ]
    assert [tuple(r) for r in graph.community_stats(metrics).collect()] == [(7, 12, 2.5), (8, 1, 6.0)]
    _, edges = _graph(spark, [], [("w11", "w10"), ("w11", "w11"), ("w11", "w00"), ("w12", "w11")])
    top = {r.work_id: r for r in graph.community_subgraph(works, metrics, edges, 7, 10).collect()}
    assert set(top) == {f"w{i:02}" for i in range(2, 12)}
    assert top["w11"].out_edges == ["w10", "w11"] and (top["w02"].node_count, top["w02"].edge_count) == (10, 2)
    draw = lambda seed: {r.work_id for r in graph.community_subgraph(works, metrics, edges, 7, 10, "random", seed).collect()}
    assert len(draw(1)) == 10 and draw(1) == draw(1) and len({frozenset(draw(k)) for k in range(4)}) > 1
    assert graph.community_subgraph(works, metrics, edges, 99).count() == 0
    seeds = graph.seed_papers(works, metrics, 5, min_citations=6).orderBy("seed_rank").collect()
    assert [(r.seed_rank, r.work_id) for r in seeds] == [(1, "w12"), (2, "w10"), (3, "w11"), (4, "w08"), (5, "w09")]
