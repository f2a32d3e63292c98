import datetime as dt

from paperlake.operators import selection


def test_quota_cut():
    assert [q for _, _, q in selection.sample_quotas(200, 2015, 2024)] == [30, 40, 50, 80]
    assert [q for _, _, q in selection.sample_quotas(200, 2018, 2024)] == [30, 40, 50]
    assert [q for _, _, q in selection.sample_quotas(50, 2015, 2024)] == [20, 20, 10, 0]
    assert selection.sample_quotas(100, 2010, 2012) == [(2010, 2012, 20)]


def test_phrase_boundaries_and_literals(spark):
    rows = [
        ("1", "Cell growth in mice", None, "b"),
        ("2", "Cellular growth", None, "b"),
        ("3", None, "the cell_growth case", "b"),
        ("4", "A (b+c) test", None, "b"),
        ("5", "ÉCOLE study", None, "b"),
    ]
    df = spark.createDataFrame(rows, "pmid string, title string, abstract string, _batch_id string")
    got = {r.pmid for r in selection.select_by_phrase(df, ["cell growth", "(b+c)", "école"]).collect()}
    assert got == {"1", "4", "5"}


def test_category_and_dates(spark):
    rows = [
        ("a", ["cs.X"], "2020-05-01T00:00:00Z"), ("b", ["cs.Y"], "2020-05-01T00:00:00Z"),
        ("c", ["cs.X"], None), ("d", ["cs.X", "cs.Z"], "2021"), ("e", ["cs.X"], "2021-02-30T00:00:00Z"),
    ]
    df = spark.createDataFrame(rows, "arxiv_id string, categories array<string>, published string")
    got = {r.arxiv_id for r in selection.select_by_category(df, ["cs.X"], dt.date(2020, 1, 1), dt.date(2021, 1, 1)).collect()}
    assert got == {"a", "d"}
    open_ended = {r.arxiv_id for r in selection.select_by_category(df, ["cs.X"]).collect()}
    assert open_ended == {"a", "c", "d", "e"}
