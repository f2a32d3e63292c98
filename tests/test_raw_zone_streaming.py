import os

import pytest
from pyspark.sql import functions as F

from paperlake.schemas import SOURCES
from paperlake.sources.raw_zone import raw_zone_stats, read_raw_zone, write_raw_zone
from paperlake.sources.records import read_all_records
from paperlake.streaming.harvest import harvest_incremental_landing, harvest_stream_monitor
from tests.compare import spark_rows


def test_raw_zone_round_trip(spark, data_dir, tmp_path):
    raw = read_all_records(spark, os.path.join(data_dir, "sf0.01"))
    zone = str(tmp_path / "zone")
    written = write_raw_zone(spark, raw, zone).collect()
    assert sum(r.records for r in written) == sum(df.where(F.col(SOURCES[s][2]).isNotNull()).count() + df.where(
        F.col(SOURCES[s][2]).isNull()).count() for s, df in raw.items())
    # Rewriting every batch replaces the files instead of adding to them.
    write_raw_zone(spark, raw, zone)
    kept, counts = read_raw_zone(spark, zone, quarantine=str(tmp_path / "bad"))
    for source, df in raw.items():
        want = df.where(F.col(SOURCES[source][2]).isNotNull())
        assert spark_rows(kept[source].select(*want.columns)) == spark_rows(want), source
    by = {r.source: r for r in counts.collect()}
    for source, df in raw.items():
        assert by[source].rows_read == df.count()
        assert by[source].rows_rejected == df.where(F.col(SOURCES[source][2]).isNull()).count()
    stats = {r.source: r for r in raw_zone_stats(spark, zone).collect()}
    assert set(stats) == set(raw) and all(r.files >= 1 and r.bytes > 0 for r in stats.values())


def test_missing_source_reads_empty(spark, tmp_path):
    kept, counts = read_raw_zone(spark, str(tmp_path / "nothing"))
    assert all(r.rows_read == 0 for r in counts.collect())


def test_landing_is_the_same_in_one_or_many_triggers(spark, data_dir, tmp_path):
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.01", "harvest_pages.parquet"))
    one = harvest_incremental_landing(
        spark, os.path.join(data_dir, "sf0.01"), str(tmp_path / "a/raw"), str(tmp_path / "a/state"),
        str(tmp_path / "a/cp"), file_glob="harvest_pages.parquet",
    )
    single = spark_rows(one)
    # The same pages as three files, one file per trigger, with a restart in between.
    import pyarrow as pa
    import pyarrow.parquet as pq

    src = tmp_path / "pages"
    src.mkdir()
    table = pq.read_table(os.path.join(data_dir, "sf0.01", "harvest_pages.parquet")).sort_by([("fetched_at", "descending")])
    for i in range(3):
        pq.write_table(table.take(pa.array(range(i, table.num_rows, 3))), str(src / f"f{i}.parquet"))
    src = str(src)
    args = (spark, src, str(tmp_path / "b/raw"), str(tmp_path / "b/state"), str(tmp_path / "b/cp"))
    harvest_incremental_landing(*args, file_glob="*.parquet", files_per_trigger=1)
    again = harvest_incremental_landing(*args, file_glob="*.parquet", files_per_trigger=1)
    assert spark_rows(again) == single
    keys = again.groupBy("source", "batch_id").agg(F.countDistinct("page_id").alias("n")).collect()
    assert all(r.n == 1 for r in keys)
    from paperlake.sources.raw_zone import read_source

    for source in ("arxiv", "pubmed", "openalex"):
        folders = read_source(spark, str(tmp_path / "b/raw"), source).groupBy("batch").agg(
            F.countDistinct("ingest_date").alias("dates")
        )
        assert folders.where("dates > 1").count() == 0


def _pages_with_an_earlier_fetch(data_dir, tmp_path):
    """Real pages as one file, and one of them fetched a day earlier (made up) with another batch's payload as a second file."""
    import datetime as dt

    import pyarrow.parquet as pq

    pages = pq.read_table(os.path.join(data_dir, "sf0.01", "harvest_pages.parquet")).to_pylist()
    schema = pq.read_schema(os.path.join(data_dir, "sf0.01", "harvest_pages.parquet"))
    good = [p for p in pages if p["source"] == "arxiv" and p["http_status"] == 200 and p["payload"].rstrip().endswith("</feed>")]
    earlier = {**good[0], "page_id": -1, "fetched_at": min(p["fetched_at"] for p in pages) - dt.timedelta(days=1), "payload": good[-1]["payload"]}
    import pyarrow as pa

    (tmp_path / "pages").mkdir()
    return lambda name, own: pq.write_table(pa.Table.from_pylist(own, schema), str(tmp_path / "pages" / name)), pages, earlier


def _batch_folders(zone, batch):
    return [str(p.relative_to(zone)) for p in zone.glob("arxiv/*/batch=*") if p.name == f"batch={batch}"]


def test_restart_with_an_earlier_page_leaves_one_copy(spark, data_dir, tmp_path, monkeypatch):
    from paperlake.streaming import harvest

    write, pages, earlier = _pages_with_an_earlier_fetch(data_dir, tmp_path)
    args = (spark, str(tmp_path / "pages"), str(tmp_path / "raw"), str(tmp_path / "state"), str(tmp_path / "cp"))
    write("a.parquet", pages)
    own = (F.col("source") == "arxiv") & (F.col("batch_id") == earlier["batch_id"])
    before = harvest_incremental_landing(*args).where(own).collect()
    old = _batch_folders(tmp_path / "raw", earlier["batch_id"])
    assert len(old) == 1 and -1 not in {r.page_id for r in before}

    write("b.parquet", [earlier])
    # The next run stops after its first folders are written, and the one after that makes up for it.
    landed, real = [], harvest.write_source

    def stops(*given):
        if landed:
            raise RuntimeError("stopped")
        landed.append(given[2])
        real(*given)

    monkeypatch.setattr(harvest, "write_source", stops)
    with pytest.raises(RuntimeError):
        harvest_incremental_landing(*args)
    monkeypatch.setattr(harvest, "write_source", real)
    after = harvest_incremental_landing(*args)
    new = _batch_folders(tmp_path / "raw", earlier["batch_id"])
    assert len(new) == 1 and new != old
    assert {r.page_id for r in after.where(own).collect()} == {-1}

    once = harvest_incremental_landing(spark, str(tmp_path / "pages"), str(tmp_path / "raw1"), str(tmp_path / "state1"), str(tmp_path / "cp1"))
    assert spark_rows(after) == spark_rows(once)
    folders = lambda zone: sorted(str(p.relative_to(zone)) for p in zone.glob("[!_]*/*/batch=*"))
    assert folders(tmp_path / "raw") == folders(tmp_path / "raw1")


def test_partition_names_are_spelt_as_spark_does(spark, tmp_path):
    from paperlake.sources.raw_zone import partition_name

    value = 'a:b/c d%e"f#[g]^h=i'
    spark.createDataFrame([(1, value)], "n int, part string").write.partitionBy("part").json(str(tmp_path / "t"))
    assert (tmp_path / "t" / f"part={partition_name(value)}").is_dir()


def test_monitor_matches_batch_aggregate(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    got = harvest_stream_monitor(spark, folder, str(tmp_path / "out"), str(tmp_path / "cp"),
                                 file_glob="harvest_pages.parquet")
    pages = spark.read.parquet(os.path.join(folder, "harvest_pages.parquet"))
    first = pages.groupBy("source", "batch_id").agg(F.min("fetched_at").alias("f"))
    want = (
        pages.join(first, ["source", "batch_id"])
        .groupBy("source", F.window("fetched_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("pages"), F.count_if(F.col("http_status") != 200).alias("failed"),
             F.sum(F.octet_length("payload")).alias("bytes"), F.count_if(F.col("fetched_at") > F.col("f")).alias("r"))
        .select("source", F.col("w.start"), F.col("w.end"), "pages", "failed", "bytes", "r")
    )
    assert spark_rows(got) == spark_rows(want)


def test_finished_windows_are_written_once(spark, tmp_path):
    """Made-up pages over a month, one file per trigger, and a second run with later ones."""
    import datetime as dt

    from paperlake.schemas import HARVEST_PAGE

    def write(days):
        rows = [(d * 10 + k, "arxiv", f"b{d}", "*", dt.datetime(2026, 1, 1, k) + dt.timedelta(days=d), 200 if k else 500, "é") for d in days for k in range(3)]
        spark.createDataFrame(rows, HARVEST_PAGE).coalesce(1).write.mode("append").parquet(str(tmp_path / "pages"))

    args = (spark, str(tmp_path / "pages"), str(tmp_path / "out"), str(tmp_path / "cp"))
    for days in (range(0, 10), range(8, 20), range(20, 30)):
        write(days)
        got = harvest_stream_monitor(*args, files_per_trigger=1).collect()
        assert len({r.window_start for r in got}) == len(got) == 3 * (max(days) + 1)
        finished = spark.read.parquet(str(tmp_path / "out")).collect()
        assert len({r.window_start for r in finished}) == len(finished) and len(finished) >= 3 * (max(days) - 8)
    assert {(r.pages, r.failed, r.retried) for r in got if r.window_start.day in (9, 10)} == {(2, 2, 0), (2, 0, 2)}


def test_load_tables_registers_written_tables(spark, data_dir, tmp_path):
    from paperlake.plans.etl_job import run_etl
    from paperlake.sources.records import load_tables

    out = str(tmp_path / "curated")
    run_etl(spark, read_all_records(spark, os.path.join(data_dir, "sf0.001")), out)
    names = load_tables(spark, out, str(tmp_path / "no-marts"))
    assert set(names) == {"works", "authors", "work_authors", "venues", "citations"}
    assert spark.sql("SELECT count(*) AS n FROM works").first().n > 0
    rejected = spark.read.parquet(f"{out}/_quarantine_counts").collect()
    assert {r.source for r in rejected} == {"arxiv", "pubmed", "openalex"}
