"""Hand-made cases for author profiles, the change feed and streamed citation counts. All names and ids are made up."""

import datetime as dt

from paperlake.operators import changes, people
from paperlake.schemas import NORMALIZED
from paperlake.operators.etl import unify_works
from paperlake.streaming.citations import RECORD, citation_gains


def test_profiles(spark):
    schema = "work_id string, year int, primary_field string, authors array<struct<name: string, affiliation: string>>, orcids array<string>"
    rows = [
        ("a", 2001, "cs", ["Ray", "Li"]), ("b", None, "bio", ["Ray", "Ray", "Mo"]), ("c", 2010, "cs", ["Ray"]), ("d", 2005, "art", ["ray ", "Li"]),
        ("e", None, None, ["Solo"]),
    ]
    deduped = spark.createDataFrame([(w, y, f, [(n, None) for n in names], None) for w, y, f, names in rows], schema)
    counts = spark.createDataFrame([("a", 9), ("b", 4), ("c", 3), ("d", 1), ("e", 0)], "work_id string, citation_count long")
    got = {r.name.strip().lower(): tuple(r)[2:] for r in people.author_profiles(deduped, counts).collect()}
    assert got == {
        "ray": (4, 17, 3, 2001, 2010, ["cs", "art", "bio"], 2),
        "li": (2, 10, 1, 2001, 2005, ["art", "cs"], 1),
        "mo": (1, 4, 1, None, None, ["bio"], 1),
        "solo": (1, 0, 0, None, None, [], 0),
    }


def test_change_feed(spark):
    def records(*rows):
        whole = [{f.name: None for f in NORMALIZED.fields} | dict(zip(("source_id", "source", "title", "doi", "fields", "_ingested_at"), r, strict=True)) for r in rows]
        return unify_works(spark.createDataFrame([tuple(r.values()) for r in whole], NORMALIZED))

    day = lambda n: dt.datetime(2026, 1, n)
    before = [
        ("arxiv:1", "arxiv", "One", "10.1/X", ["cs"], day(1)), ("arxiv:2", "arxiv", "Two", None, None, day(1)), ("arxiv:3", "arxiv", "Three", None, ["a", "b"], day(1)),
    ]
    later = [("openalex:W1", "openalex", "One", "https://doi.org/10.1/x", None, day(2)), ("arxiv:3", "arxiv", "three", None, ["b", "a"], day(3))]
    feed = changes.works_change_feed(records(*before), records(*before, *later))
    ids = {r.work_id: r.source_id for r in records(*before, *later).collect()}
    got = {(ids[r.work_id], r.change, tuple(r.changed_columns), ids.get(r.replaced_by)) for r in feed.collect()}
    assert got == {
        ("arxiv:1", "delete", (), "openalex:W1"), ("openalex:W1", "insert", (), None), ("arxiv:3", "update", ("fields", "title"), None),
    }


def test_citation_gains_over_restarts(spark, out_dir):
    def land(*rows):
        spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("append").parquet(f"{out_dir}/records")

    def gains():
        found = citation_gains(spark, f"{out_dir}/records", f"{out_dir}/table", f"{out_dir}/checkpoint", files_per_trigger=1)
        return {r.openalex_id: (r.first_seen.day, r.last_seen.day, r.first_count, r.latest_count, r.gain) for r in found.collect()}

    land(("W1", 5, "2026-01-03T00:00:00"), ("W1", 9, "2026-01-20T00:00:00"), (None, 7, "2026-01-01T00:00:00"), ("W2", 4, "2026-01-05T10:00:00.5"))
    land(("W1", 6, "2026-01-03T00:00:00"), ("W1", 9, "2026-01-20T00:00:00"))
    assert gains() == {"W1": (3, 20, 6, 9, 3), "W2": (5, 5, 4, 4, 0)}
    land(("W2", 8, "2026-01-02T00:00:00"), ("W1", 9, "2026-01-10T00:00:00"))
    assert gains() == gains() == {"W1": (3, 20, 6, 9, 3), "W2": (2, 5, 8, 4, -4)}


def test_streams_read_tables_of_one_file_and_of_many(spark, data_dir, out_dir):
    from paperlake.plans import queries

    for name in ("openalex_records", "harvest_pages"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{out_dir}/{name}.parquet")
    for query in (queries.citation_gains, queries.harvest_stream_monitor):
        want = sorted(query(spark, f"{data_dir}/sf0.001").collect(), key=str)
        assert want and sorted(query(spark, out_dir).collect(), key=str) == want
