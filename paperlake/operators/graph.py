"""Citation-graph analytics: edge validation, in-degree, PageRank, communities,
neighbourhoods, shortest paths and graph summaries.

The graph is two DataFrames: vertices (curated works) and directed edges
``citing_work_id -> cited_work_id``.  Iterative algorithms run as a loop of
joins and aggregations; the edge table is partitioned once by its join key and
kept, and the per-vertex state is checkpointed into the session's shared
checkpoint folder every few rounds so plans and lineage stay short and a lost
executor only recomputes from the last checkpoint.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.operators.topk import top_k_per_group
from paperlake.session import checkpoint_rows, shuffle_partitions, stored

# Rounds between checkpoints.  PageRank reads its previous ranks once per round, so two
# rounds per checkpoint keep the plan short; label propagation reads its labels twice per
# round (votes and fallback), so it checkpoints every round to keep the plan from doubling.
PAGERANK_CHECKPOINT_EVERY = 2
PROPAGATION_CHECKPOINT_EVERY = 1
# Votes that one copy of a work's label hands out; a much-cited work's label is copied to several tasks.
VOTES_PER_COPY = 10_000


@contextmanager
def fixed_partitioning(spark):
    """Run an iterative loop with adaptive execution off, restoring the caller's setting after.

    The loop's inputs are hash-partitioned once and checkpointed.  With adaptive
    execution on, Spark does not trust that partitioning and reshuffles the edge
    list every round; with it off, each round shuffles only the per-vertex
    partial sums.  Skew needs no adaptive help here: those sums are combined
    map-side, and the joins are co-partitioned.
    """
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def valid_edges(citations: DataFrame, works: DataFrame) -> DataFrame:
    """Distinct edges whose two ends are both works (two semi-joins)."""
    ids = works.select("work_id")
    return (
        citations.select("citing_work_id", "cited_work_id")
        .join(ids.withColumnRenamed("work_id", "citing_work_id"), "citing_work_id", "left_semi")
        .join(ids.withColumnRenamed("work_id", "cited_work_id"), "cited_work_id", "left_semi")
        .select("citing_work_id", "cited_work_id")
        .distinct()
    )


def citation_counts(edges: DataFrame, works: DataFrame) -> DataFrame:
    """In-corpus in-degree of every work, 0 when uncited."""
    indeg = edges.groupBy(F.col("cited_work_id").alias("work_id")).agg(F.count(F.lit(1)).alias("n"))
    return works.select("work_id").join(indeg, "work_id", "left").select(
        "work_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("citation_count")
    )


def pagerank(works: DataFrame, edges: DataFrame, reset: float = 0.15, max_iter: int = 20) -> DataFrame:
    """Fixed-iteration PageRank whose ranks sum to the number of works.

    Each round ``r(v) = reset + (1 - reset) * sum(r(u) / outdeg(u))`` over edges
    ``u -> v``; rank held by works without out-edges is not passed on.  After the
    last round every rank is scaled by ``N / sum(r)``.

    The weighted edge list is hash-partitioned by the citing id once and kept;
    each round joins it with the rank table (partitioned by work id the same way),
    so the edges are not reshuffled.  Only the per-target partial sums move.
    """
    spark = works.sparkSession
    parts = shuffle_partitions(spark)
    edges = stored(edges)  # resolved with adaptive execution, which splits much-cited works
    with fixed_partitioning(spark):
        # Hash-partitioned once and checkpointed, so every round joins on these keys
        # without reshuffling the edge list (see ``fixed_partitioning``).
        vertices = checkpoint_rows(works.select("work_id").distinct().repartition(parts, "work_id"))
        outdeg = edges.groupBy("citing_work_id").agg(F.count(F.lit(1)).alias("outdeg"))
        weighted = checkpoint_rows(
            edges.join(outdeg, "citing_work_id")
            .select(
                F.col("citing_work_id").alias("src"),
                F.col("cited_work_id").alias("dst"),
                (F.lit(1.0) / F.col("outdeg")).alias("w"),
            )
            .repartition(parts, "src")
        )
        ranks = vertices.withColumn("r", F.lit(1.0))
        for i in range(max_iter):
            contrib = (
                weighted.join(ranks.withColumnRenamed("work_id", "src"), "src")
                .groupBy(F.col("dst").alias("work_id"))
                .agg(F.sum(F.col("r") * F.col("w")).alias("s"))
            )
            ranks = vertices.join(contrib, "work_id", "left").select(
                "work_id", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce("s", F.lit(0.0))).alias("r")
            )
            if (i + 1) % PAGERANK_CHECKPOINT_EVERY == 0 or i + 1 == max_iter:
                ranks = checkpoint_rows(ranks)
        totals = ranks.agg(F.count(F.lit(1)).alias("n"), F.sum("r").alias("s")).first()
    factor = (totals["n"] / totals["s"]) if totals["n"] and totals["s"] else 1.0
    return ranks.select("work_id", (F.col("r") * F.lit(factor)).alias("pagerank"))


def initial_label(work_id: str = "work_id"):
    """The starting community label: the first 15 hex digits of the work id as a bigint."""
    return F.conv(F.substring(work_id, 1, 15), 16, 10).cast("bigint")


def label_propagation(works: DataFrame, edges: DataFrame, max_iter: int = 10, votes_per_copy: int = VOTES_PER_COPY) -> DataFrame:
    """Synchronous label propagation; ties go to the smallest label.

    Every edge gives each end one vote carrying the other end's label (a mutual
    citation votes twice, a self-citation gives two votes for the own label).
    Votes are counted per (vertex, label) with map-side partial aggregation, so a
    much-cited hub receives one row per distinct neighbouring label per map task
    rather than one per edge. The hub's own votes are dealt over copies of its label,
    one for every ``votes_per_copy`` of its edges, so no task sends them all.
    """
    spark = works.sparkSession
    parts = shuffle_partitions(spark)
    e = stored(edges).select(F.col("citing_work_id").alias("a"), F.col("cited_work_id").alias("b"))
    votes = e.select(F.col("a").alias("dst"), F.col("b").alias("src")).unionAll(e.select(F.col("b").alias("dst"), F.col("a").alias("src")))
    copies = stored(votes.groupBy("src").agg(F.ceil(F.count(F.lit(1)) / votes_per_copy).cast("int").alias("copies")))
    # Joined with adaptive execution, which splits much-cited works.
    dealt = stored(votes.join(copies, "src").select("dst", "src", F.pmod(F.xxhash64("dst"), F.col("copies")).cast("int").alias("copy")))
    with fixed_partitioning(spark):
        vertices = works.select("work_id").distinct().join(copies.withColumnRenamed("src", "work_id"), "work_id", "left")
        labels = checkpoint_rows(vertices.repartition(parts, "work_id")).withColumn("label", initial_label())
        votes_from = checkpoint_rows(dealt.repartition(parts, "src", "copy"))
        for i in range(max_iter):
            senders = labels.where("copies is not null").select(
                F.col("work_id").alias("src"), "label", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
            )
            counts = (
                votes_from.join(senders, ["src", "copy"])
                .groupBy("dst", "label")
                .agg(F.count(F.lit(1)).alias("votes"))
            )
            best = counts.groupBy(F.col("dst").alias("work_id")).agg(
                F.max_by("label", F.struct(F.col("votes"), -F.col("label"))).alias("new_label")
            )
            labels = labels.join(best, "work_id", "left").select(
                "work_id", "copies", F.coalesce("new_label", "label").alias("label")
            )
            if (i + 1) % PROPAGATION_CHECKPOINT_EVERY == 0 or i + 1 == max_iter:
                labels = checkpoint_rows(labels)
    return labels.select("work_id", F.col("label").alias("community_id"))


def work_metrics(
    works: DataFrame,
    edges: DataFrame,
    reset: float = 0.15,
    pagerank_iter: int = 20,
    propagation_iter: int = 10,
    communities: bool = True,
) -> DataFrame:
    """The metrics table: pagerank, community_id and citation_count per work.

    With ``communities=False`` label propagation is skipped and ``community_id``
    is null, for consumers that only rank by pagerank and citations.
    """
    edges = stored(edges)
    ranks = pagerank(works, edges, reset, pagerank_iter)
    counts = citation_counts(edges, works)
    out = works.select("work_id").join(ranks, "work_id", "left")
    if communities:
        out = out.join(label_propagation(works, edges, propagation_iter), "work_id", "left")
    else:
        out = out.withColumn("community_id", F.lit(None).cast("bigint"))
    return stored(
        out.join(counts, "work_id", "left").select("work_id", "pagerank", "community_id", "citation_count")
    )


def lookup_works(works: DataFrame, metrics: DataFrame, ids: DataFrame) -> DataFrame:
    """Works named in ``ids`` (column ``work_id``) with metrics; missing rank and count are 0."""
    wanted = works.join(ids.select("work_id").distinct(), "work_id", "left_semi")
    return wanted.join(metrics, "work_id", "left").select(
        "work_id", "title", "year", "source", "primary_field",
        F.coalesce("pagerank", F.lit(0.0)).alias("pagerank"),
        F.coalesce("citation_count", F.lit(0)).cast("bigint").alias("citation_count"),
        "community_id",
    )


def graph_request_ids(requests: DataFrame) -> DataFrame:
    """Distinct non-null ids named by graph requests, as centres or targets."""
    return (
        requests.select(F.col("work_id"))
        .unionAll(requests.select(F.col("target_work_id").alias("work_id")))
        .where(F.col("work_id").isNotNull())
        .distinct()
    )


def _in_years(year, year_from, year_to):
    ok_from = F.when(year_from.isNull(), F.lit(True)).otherwise(year.isNotNull() & (year >= year_from))
    ok_to = F.when(year_to.isNull(), F.lit(True)).otherwise(year.isNotNull() & (year <= year_to))
    return ok_from & ok_to


def neighborhood_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected neighbourhood requests, defaults applied."""
    r = requests.where(F.col("kind") == "neighborhood").select(
        "request_id",
        F.col("work_id").alias("center"),
        F.coalesce("hops", F.lit(1)).alias("hops"),
        F.coalesce("max_nodes", F.lit(50)).alias("max_nodes"),
        F.coalesce("direction", F.lit("both")).alias("direction"),
        "year_from",
        "year_to",
    )
    ok = F.col("hops").between(1, 3) & F.col("max_nodes").between(10, 200) & F.col("direction").isin(
        "both", "citing", "cited"
    )
    return r.where(ok), r.where(~ok)


def citation_neighborhood(
    works: DataFrame, metrics: DataFrame, edges: DataFrame, requests: DataFrame, max_hops: int = 3
) -> DataFrame:
    """Works reached within ``hops`` of each request's centre, capped by rank.

    All requests expand together, one frontier join per hop.  ``citing`` follows
    edges into a work (its citers), ``cited`` edges out of it, ``both`` either.
    Kept nodes: the centre, then by hop, pagerank descending, work id; the
    traversed edges (hop h to a newly found hop h+1 work) are filtered to kept
    ends last.  A request that has found more than ``max_nodes`` works stops, since
    works of later hops would not be kept.
    """
    accepted, _ = neighborhood_requests(requests)
    info = works.select("work_id", "year").join(metrics.select("work_id", "pagerank"), "work_id", "left")
    req = accepted.join(info.select(F.col("work_id").alias("center")), "center", "left_semi")
    req = req.persist(StorageLevel.MEMORY_AND_DISK)
    e = edges.select("citing_work_id", "cited_work_id")
    # from -> to with the direction in which the step follows the stored edge.
    adj = e.select(
        F.col("citing_work_id").alias("from"), F.col("cited_work_id").alias("to"), F.lit("cited").alias("dir"),
        F.col("citing_work_id").alias("e_citing"), F.col("cited_work_id").alias("e_cited"),
    ).unionAll(
        e.select(
            F.col("cited_work_id").alias("from"), F.col("citing_work_id").alias("to"), F.lit("citing").alias("dir"),
            F.col("citing_work_id").alias("e_citing"), F.col("cited_work_id").alias("e_cited"),
        )
    )
    visited = req.select("request_id", F.col("center").alias("work_id"), F.lit(0).alias("hop"))
    frontier = visited
    traversed = None
    for h in range(max_hops):
        step = (
            frontier.join(req.select("request_id", "hops", "direction", "year_from", "year_to"), "request_id")
            .where(F.col("hops") > F.lit(h))
            .join(adj, F.col("work_id") == F.col("from"))
            .where((F.col("direction") == "both") | (F.col("direction") == F.col("dir")))
            .join(info.select(F.col("work_id").alias("to"), F.col("year").alias("to_year")), "to")
            .where(_in_years(F.col("to_year"), F.col("year_from"), F.col("year_to")))
            .select("request_id", "to", "e_citing", "e_cited")
        )
        step = step.join(
            visited.select("request_id", F.col("work_id").alias("to")), ["request_id", "to"], "left_anti"
        )
        step = checkpoint_rows(step)
        found = step.select("request_id", F.col("to").alias("work_id")).distinct().withColumn("hop", F.lit(h + 1))
        edges_h = step.select("request_id", "e_citing", "e_cited").distinct()
        traversed = edges_h if traversed is None else traversed.unionAll(edges_h)
        visited = checkpoint_rows(visited.unionAll(found))
        going = (
            visited.groupBy("request_id").agg(F.count(F.lit(1)).alias("n"))
            .join(req.select("request_id", "max_nodes"), "request_id").where("n <= max_nodes")
        )
        frontier = found.join(going, "request_id", "left_semi")
    ranked = visited.join(info.select("work_id", "pagerank"), "work_id", "left").join(
        req.select("request_id", "max_nodes"), "request_id"
    )
    found = visited.groupBy("request_id").agg(F.count(F.lit(1)).alias("found_count"))
    ranked = ranked.join(found, "request_id")
    kept = top_k_per_group(
        ranked,
        ["request_id"],
        [F.col("hop").asc(), F.col("pagerank").desc_nulls_last(), F.col("work_id").asc()],
        "max_nodes",
        rank_col="_pos",
        salt_on=["request_id", "work_id"],
    ).drop("_pos")
    kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
    kept_ids = kept.select("request_id", "work_id")
    tr = (
        traversed.distinct()
        .join(kept_ids.withColumnRenamed("work_id", "e_citing"), ["request_id", "e_citing"], "left_semi")
        .join(kept_ids.withColumnRenamed("work_id", "e_cited"), ["request_id", "e_cited"], "left_semi")
    )
    outs = tr.groupBy("request_id", F.col("e_citing").alias("work_id")).agg(
        F.array_sort(F.collect_list("e_cited")).alias("out_edges")
    )
    edge_counts = tr.groupBy("request_id").agg(F.count(F.lit(1)).alias("edge_count"))
    node_counts = kept.groupBy("request_id").agg(F.count(F.lit(1)).alias("node_count"))
    return (
        kept.join(outs, ["request_id", "work_id"], "left")
        .join(node_counts, "request_id")
        .join(edge_counts, "request_id", "left")
        .select(
            "request_id",
            "work_id",
            F.col("hop").cast("int").alias("hop"),
            F.coalesce("pagerank", F.lit(0.0)).alias("pagerank"),
            F.coalesce("out_edges", F.array().cast("array<string>")).alias("out_edges"),
            F.col("node_count").cast("bigint").alias("node_count"),
            F.coalesce("edge_count", F.lit(0)).cast("bigint").alias("edge_count"),
            (F.col("found_count") > F.col("node_count")).alias("truncated"),
        )
    )


def community_subgraph(
    works: DataFrame, metrics: DataFrame, edges: DataFrame, community_id: int, max_nodes: int = 100,
    sample_method: str = "pagerank", seed: int = 0,
) -> DataFrame:
    """``max_nodes`` works of a community and the edges among them.

    ``sample_method`` ``pagerank`` keeps the top works; ``random`` keeps any, the same ones for the
    same ``seed``, in the order of a hash.

    The kept set is at most ``max_nodes`` (500) rows, a proven bound, so it is
    broadcast into the two edge semi-joins.
    """
    if not 10 <= max_nodes <= 500:
        raise ValueError("max_nodes must be within 10..500")
    orders = {"pagerank": F.col("pagerank").desc_nulls_last(), "random": F.xxhash64("work_id", F.lit(seed)).asc()}
    if sample_method not in orders:
        raise ValueError(f"sample_method must be one of {sorted(orders)}")
    members = metrics.where(F.col("community_id") == F.lit(community_id))
    kept = (
        members.orderBy(orders[sample_method], F.col("work_id").asc())
        .limit(max_nodes)
        .select("work_id", "pagerank")
    )
    kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
    ids = F.broadcast(kept.select("work_id"))
    sub = edges.join(ids.withColumnRenamed("work_id", "citing_work_id"), "citing_work_id", "left_semi").join(
        ids.withColumnRenamed("work_id", "cited_work_id"), "cited_work_id", "left_semi"
    )
    sub = sub.persist(StorageLevel.MEMORY_AND_DISK)
    outs = sub.groupBy(F.col("citing_work_id").alias("work_id")).agg(
        F.array_sort(F.collect_list("cited_work_id")).alias("out_edges")
    )
    # The kept set holds at most max_nodes (500) rows and its edges at most max_nodes squared,
    # so counting them here and numbering within one window stay small.
    edge_count = sub.count()
    return (
        kept.join(works.select("work_id", "title", "year"), "work_id", "left")
        .join(outs, "work_id", "left")
        .withColumn("node_count", F.count(F.lit(1)).over(Window.partitionBy()))
        .select(
            "work_id", "title", "year", "pagerank",
            F.coalesce("out_edges", F.array().cast("array<string>")).alias("out_edges"),
            F.col("node_count").cast("bigint"),
            F.lit(edge_count).cast("bigint").alias("edge_count"),
        )
    )


def path_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected path requests; a null ``max_depth`` means 5."""
    r = requests.where(F.col("kind") == "path").select(
        "request_id",
        F.col("work_id").alias("source"),
        F.col("target_work_id").alias("target"),
        F.coalesce("max_depth", F.lit(5)).alias("max_depth"),
    )
    ok = F.col("max_depth").between(1, 10)
    return r.where(ok), r.where(~ok)


def _next_layer(layers: list[DataFrame], neighbours: DataFrame, forward: bool) -> DataFrame:
    """The works one step beyond the last layer, each with its smallest path from (or to) the search's start.

    A neighbour of the last layer lies in that layer, the one before, or beyond, so no longer
    history is needed.
    """
    path = F.concat("path", F.array("next")) if forward else F.concat(F.array("next"), "path")
    steps = layers[-1].join(neighbours, "node").select("request_id", F.col("next").alias("node"), path.alias("path"))
    for seen in layers:
        steps = steps.join(seen.select("request_id", "node"), ["request_id", "node"], "left_anti")
    return steps.groupBy("request_id", "node").agg(F.min("path").alias("path"))


def citation_path(works: DataFrame, edges: DataFrame, requests: DataFrame, max_depth: int = 10) -> DataFrame:
    """Shortest undirected path per request; the lexicographically smallest among the shortest.

    Breadth-first search for all requests at once, by turns from the source and from the
    target, so each side explores half the distance.  Each reached work keeps the smallest
    path that joins it to its side's start; where the sides first meet, the smallest whole
    path is the answer.  A request stops when its sides meet, when one side has nothing left
    to reach, or at its depth limit.
    """
    accepted, _ = path_requests(requests)
    ids = works.select("work_id")
    known = stored(
        accepted.join(ids.withColumnRenamed("work_id", "source"), "source", "left_semi")
        .join(ids.withColumnRenamed("work_id", "target"), "target", "left_semi")
    )
    e = edges.select("citing_work_id", "cited_work_id")
    neighbours = stored(
        e.select(F.col("citing_work_id").alias("node"), F.col("cited_work_id").alias("next"))
        .unionAll(e.select(F.col("cited_work_id").alias("node"), F.col("citing_work_id").alias("next")))
        .where("node <> next").distinct()
    )
    apart = known.where("source <> target")
    sides = [[apart.select("request_id", F.col(end).alias("node"), F.array(end).alias("path"))] for end in ("source", "target")]
    hits = known.where("source = target").select("request_id", F.array("source").alias("path"))
    beyond_first = lambda path: F.slice(path, 2, F.size(path))
    for depth in range(1, max_depth + 1):
        forward = depth % 2 == 1
        layers, facing = sides if forward else sides[::-1]
        reached = stored(_next_layer(layers, neighbours, forward))
        whole = F.concat("path", beyond_first("_facing")) if forward else F.concat("_facing", beyond_first("path"))
        met = stored(
            reached.join(facing[-1].select("request_id", "node", F.col("path").alias("_facing")), ["request_id", "node"])
            .groupBy("request_id").agg(F.min(whole).alias("path"))
        )
        hits = hits.unionAll(met)
        going = (
            apart.where(F.col("max_depth") > depth).select("request_id")
            .join(reached, "request_id", "left_semi").join(met, "request_id", "left_anti")
        )
        if going.isEmpty():
            break
        layers, facing = ([layer.join(going, "request_id", "left_semi") for layer in side] for side in ([layers[-1], reached], facing))
        sides = [layers, facing] if forward else [facing, layers]
    steps = hits.select(
        "request_id",
        (F.size("path") - 1).cast("int").alias("length"),
        F.posexplode("path").alias("step", "work_id"),
    ).join(works.select("work_id", "title", "year"), "work_id", "left")
    found_rows = steps.select(
        "request_id", F.lit(True).alias("found"), "length", F.col("step").cast("int").alias("step"),
        "work_id", "title", "year",
    )
    missing = accepted.select("request_id").join(hits.select("request_id"), "request_id", "left_anti").select(
        "request_id",
        F.lit(False).alias("found"),
        F.lit(None).cast("int").alias("length"),
        F.lit(None).cast("int").alias("step"),
        F.lit(None).cast("string").alias("work_id"),
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("int").alias("year"),
    )
    return found_rows.unionByName(missing)


def graph_stats(works: DataFrame, edges: DataFrame, metrics: DataFrame) -> DataFrame:
    """Nodes, edges, communities, mean degree 2E/N and directed density E/(N(N-1)).

    One aggregation over the three inputs stacked, so no join of partial results.
    """
    stacked = (
        works.select(F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("community_id"))
        .unionAll(edges.select(F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("community_id")))
        .unionAll(metrics.select(F.lit(2).alias("kind"), F.col("community_id").cast("bigint")))
    )
    one = stacked.agg(
        F.count_if(F.col("kind") == 0).alias("nodes"),
        F.count_if(F.col("kind") == 1).alias("edges"),
        F.countDistinct("community_id").alias("communities"),
    )
    nodes, e = F.col("nodes").cast("double"), F.col("edges").cast("double")
    return one.select(
        F.col("nodes").cast("bigint"),
        F.col("edges").cast("bigint"),
        F.col("communities").cast("bigint"),
        F.coalesce(F.round(F.try_divide(2 * e, nodes), 2), F.lit(0.0)).alias("mean_degree"),
        F.when(F.col("nodes") > 1, e / (nodes * (nodes - 1))).otherwise(F.lit(0.0)).alias("density"),
    )


def community_stats(metrics: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` largest communities with size and mean pagerank."""
    if not 1 <= limit <= 50:
        raise ValueError("limit must be within 1..50")
    return (
        metrics.where(F.col("community_id").isNotNull())
        .groupBy("community_id")
        .agg(F.count(F.lit(1)).alias("size"), F.avg("pagerank").alias("mean_pagerank"))
        .orderBy(F.col("size").desc(), F.col("community_id").asc())
        .limit(limit)
        .select("community_id", F.col("size").cast("bigint"), "mean_pagerank")
    )


def seed_papers(works: DataFrame, metrics: DataFrame, size: int = 20, min_citations: int = 0) -> DataFrame:
    """Of the top ``2 * size`` works by pagerank, the first ``size`` with enough citations."""
    if not 5 <= size <= 100:
        raise ValueError("size must be within 5..100")
    joined = works.select("work_id", "title", "year").join(metrics, "work_id", "left").select(
        "work_id", "title", "year",
        F.coalesce("pagerank", F.lit(0.0)).alias("pagerank"),
        F.coalesce("citation_count", F.lit(0)).cast("bigint").alias("citation_count"),
    )
    pool = joined.orderBy(F.col("pagerank").desc(), F.col("work_id").asc()).limit(2 * size)
    chosen = pool.where(F.col("citation_count") >= min_citations)
    w = Window.orderBy(F.col("pagerank").desc(), F.col("work_id").asc())
    # The pool holds at most 2 * size (200) rows, so one ordered window over it is bounded.
    return (
        chosen.withColumn("seed_rank", F.row_number().over(w))
        .where(F.col("seed_rank") <= size)
        .select(F.col("seed_rank").cast("int"), "work_id", "title", "year", "pagerank", "citation_count")
    )
