"""Bucketed tables, and topics for new works from a saved model."""

import pytest

from paperlake.plans import queries, topic_updates
from paperlake.sources.bucketed import read_bucketed, update_bucketed
from tests.compare import spark_rows

SCHEMA = "id string, part int, value array<string>"


def files(path):
    return {str(p.relative_to(path)): p.stat().st_mtime_ns for p in path.glob("data/**/*.parquet")}


def test_updates_touch_only_buckets_with_changes(spark, tmp_path):
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    path = str(tmp_path / "t")
    rows = [(f"k{i}", p, [str(i), None]) for i in range(200) for p in range(i % 3)]
    update_bucketed(frame(rows), path, "id", buckets=16)
    assert spark_rows(read_bucketed(spark, path)) == spark_rows(frame(rows))
    before = files(tmp_path / "t")
    assert update_bucketed(frame([r for r in rows if r[0] < "k3"]), path, "id", buckets=16) == []
    assert files(tmp_path / "t") == before

    # One key gets fewer rows, one is new, one goes, and one stays as it is.
    changes = [("k2", 0, ["2", None]), ("new", 0, None), ("k5", 0, ["5", None]), ("k5", 1, ["5", None])]
    written = update_bucketed(frame(changes), path, "id", removed=frame([("k7", 0, None), ("gone", 0, None)]), buckets=16)
    want = [r for r in rows if r[0] not in ("k2", "k5", "k7")] + changes
    assert spark_rows(read_bucketed(spark, path)) == spark_rows(frame(want))
    after = files(tmp_path / "t")
    assert 1 <= len(written) <= 3 and before.items() <= after.items()
    assert {name.split("bucket=")[1].split("/")[0] for name in after.keys() - before.keys()} <= {str(b) for b in written}

    update_bucketed(frame([]), path, "id", removed=frame(want), buckets=16)
    assert read_bucketed(spark, path).count() == 0


def test_new_works_get_topics_without_fitting_again(spark, data_dir, tmp_path, monkeypatch):
    from paperlake.plans.analytics_job import TopicParams

    works = queries.build_works(spark, f"{data_dir}/sf0.01")
    words = queries._word_lists(spark, f"{data_dir}/sf0.01")
    first = works.where("pmod(crc32(cast(work_id as binary)), 4) > 0")
    # A copy of an abstract under another id must get the same topic.
    twin = first.where("length(abstract) > 100").orderBy("work_id").limit(1)
    later = works.unionByName(twin.selectExpr("'twin' as work_id", *[c for c in works.columns if c != "work_id"]))
    store, params = str(tmp_path / "store"), TopicParams(max_iter=5)
    got = {r.work_id: r for r in topic_updates.assign_new_works(first, later, words, store, params).collect()}
    want = {r.work_id for r in later.join(first, "work_id", "left_anti").where("length(abstract) > 100").collect()}
    assert set(got) == want and "twin" in want
    assert all(r.label and 0 < r.topic_score <= 1 for r in got.values())

    monkeypatch.setattr(topic_updates, "topic_outputs", lambda *_: pytest.fail("fitted again"))
    topics = topic_updates.read_work_topics(spark, store).collect()
    assert len(topics) == later.where("length(abstract) > 100").count()
    again = topic_updates.assign_new_works(first, later, words, store, params).collect()
    assert {r.work_id: r for r in again} == got
    assert sorted(topic_updates.read_work_topics(spark, store).collect()) == sorted(topics)
    own = topic_updates.assign_new_works(first.limit(0), twin, words, store, params).first()
    assert (own.topic_id, own.topic_score) == (got["twin"].topic_id, got["twin"].topic_score)
