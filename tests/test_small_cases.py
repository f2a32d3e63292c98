"""Hand-made cases for rankings, suggestions, the raw zone and the table loader."""
from paperlake.sources import raw_zone
from paperlake.sources.records import list_tables, load_tables


def test_quarantine_keeps_lines_without_an_id_and_misses_no_source(spark, tmp_path):
    """The landed line is made up for the test."""
    folder = tmp_path / "zone" / "arxiv" / "ingest_date=2026-01-01" / "batch=b1"
    folder.mkdir(parents=True)
    (folder / "part-0.json").write_text('{"title": "no id here"}\n{"arxiv_id": "1"}\nnot json\n')
    quarantine = str(tmp_path / "rejected")
    glob = raw_zone.COMMITTED_FILES
    try:
        raw_zone.COMMITTED_FILES = "*.json"
        kept, counts = raw_zone.read_raw_zone(spark, str(tmp_path / "zone"), quarantine)
        assert [r.arxiv_id for r in kept["arxiv"].collect()] == ["1"]
        assert {r.source: r.rows_rejected for r in counts.collect()} == {"arxiv": 2, "pubmed": 0, "openalex": 0}
    finally:
        raw_zone.COMMITTED_FILES = glob
    lines = sorted(r._corrupt for r in spark.read.parquet(quarantine).collect())
    assert lines[0] == "not json" or lines[1] == "not json"
    assert any("no id here" in line for line in lines)


def test_stored_tables_become_views(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/works")
    got = {r.view_name: (r.available, r.row_count) for r in list_tables(spark, load_tables(spark, str(tmp_path))).collect()}
    assert len(got) == 15 and got["works"] == (True, 3) and got["metrics"] == (False, None)
    assert spark.sql("select max(id) m from works").first().m == 2
