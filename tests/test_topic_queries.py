"""Topic queries over a fixed assignment (they do not depend on how topics were fitted)."""

import pytest

from paperlake.operators import topics


@pytest.fixture(scope="module")
def fixed(spark):
    works = spark.createDataFrame(
        [(f"w{i}", f"T{i}", 2018 + i % 3 if i != 4 else None, "f") for i in range(6)],
        "work_id string, title string, year int, primary_field string",
    )
    wt = spark.createDataFrame(
        [("w0", 2018, 0, 0.9), ("w1", 2019, 0, 0.5), ("w2", 2020, 0, 0.9), ("w3", 2018, 1, 0.7),
         ("w4", None, 0, 0.1), ("w5", 2020, 2, 0.6)],
        "work_id string, year int, topic_id int, topic_score double",
    )
    authors = spark.createDataFrame([("a", "Ann", "X"), ("b", "Bob", None)], "author_id string, name string, affiliation string")
    slots = spark.createDataFrame(
        [("w0", "a", 0), ("w0", "a", 1), ("w1", "b", 0), ("w2", "b", 0), ("w3", "a", 0)],
        "work_id string, author_id string, position int",
    )
    labels = spark.createDataFrame(
        [(0, [("cells", 0.5)], "Cells"), (1, [], "Unknown Topic"), (3, [("x", 1.0)], "X")],
        "topic_id int, top_terms array<struct<term:string,weight:double>>, label string",
    )
    return works, wt, authors, slots, labels


def test_topic_papers_pages_by_score_then_id(fixed):
    works, wt, *_ = fixed
    first = topics.topic_papers(works, wt, 0, page=1, page_size=2).orderBy("rank").collect()
    assert [(r.rank, r.work_id) for r in first] == [(1, "w0"), (2, "w2")]
    second = topics.topic_papers(works, wt, 0, page=2, page_size=2).orderBy("rank").collect()
    assert [(r.rank, r.work_id) for r in second] == [(3, "w1"), (4, "w4")]
    with pytest.raises(ValueError):
        topics.topic_papers(works, wt, 0, page=0)


def test_topic_authors_count_slots(fixed):
    works, wt, authors, slots, _ = fixed
    rows = topics.topic_authors(authors, slots, wt, 0).collect()
    assert [(r.author_id, r.paper_count, r.name) for r in rows] == [("a", 2, "Ann"), ("b", 2, "Bob")]


def test_year_histogram_skips_null_years(fixed):
    works, wt, *_ = fixed
    rows = topics.topic_year_histogram(works, wt, 0).collect()
    assert [(r.year, r.paper_count) for r in rows] == [(2020, 1), (2019, 1), (2018, 1)]


def test_list_topics_and_details(fixed):
    works, wt, authors, slots, labels = fixed
    listed = {r.topic_id: r.paper_count for r in topics.list_topics(labels, wt).collect()}
    assert listed == {0: 4, 1: 1, 3: 0}
    details = {r.topic_id: r for r in topics.topic_details(labels, works, wt, authors, slots, limit=2).collect()}
    assert [p.work_id for p in details[0].papers] == ["w0", "w2"]
    assert [(a.author_id, a.paper_count) for a in details[0].authors] == [("a", 2), ("b", 2)]
    assert details[3].papers == [] and details[3].authors == [] and details[3].paper_count == 0
