"""Laws that hold for any input: idempotence, conservation and independence of partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from paperlake.operators import etl, graph
from paperlake.sources.records import read_all_records
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    raw = read_all_records(spark, os.path.join(data_dir, "sf0.001"))
    deduped = etl.dedup_works(etl.unify_sources(raw)).cache()
    works = etl.build_works(deduped).cache()
    edges = graph.valid_edges(etl.build_citations(deduped), works).cache()
    return deduped, works, edges


def test_dedup_is_idempotent_and_ids_unique(corpus):
    deduped, _, _ = corpus
    again = etl.dedup_works(deduped)
    assert spark_rows(again) == spark_rows(deduped)
    assert deduped.count() == deduped.select("work_id").distinct().count()


def test_ranks_sum_to_n_and_degrees_to_e(corpus):
    _, works, edges = corpus
    n, e = works.count(), edges.count()
    ranks = graph.pagerank(works, edges)
    assert ranks.agg(F.sum("pagerank")).first()[0] == pytest.approx(n)
    counts = graph.citation_counts(edges, works)
    assert counts.agg(F.sum("citation_count")).first()[0] == e
    assert edges.join(works.withColumnRenamed("work_id", "cited_work_id"), "cited_work_id", "left_anti").count() == 0


def test_results_do_not_depend_on_partitioning(spark, corpus):
    _, works, edges = corpus
    before = {r.work_id: r.pagerank for r in graph.pagerank(works, edges).collect()}
    after = {r.work_id: r.pagerank for r in graph.pagerank(works.repartition(7), edges.repartition(3)).collect()}
    assert before.keys() == after.keys()
    assert all(before[k] == pytest.approx(after[k], rel=1e-12) for k in before)
    labels = spark_rows(graph.label_propagation(works, edges, 4))
    assert spark_rows(graph.label_propagation(works.repartition(5), edges.repartition(2), 4)) == labels
