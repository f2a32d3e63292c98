"""Hand-made cases for persons, co-authors, related works, duplicates and index statistics. All names and ids are made up."""

from paperlake.operators import people

RECORD = "work_id string, authors array<struct<name: string, affiliation: string>>, orcids array<string>"


def test_persons_are_told_apart_by_orcid(spark):
    rows = [
        ("w1", [("A. Ray", "https://orcid.org/0000-000x "), ("Li Wei", "1")]),
        ("w2", [("Ana Ray", "0000-000X"), ("Li Wei", "2"), (None, "3"), ("Ana Ray", None)]),
        ("w3", [("a. ray", None), ("Li Wei", None)]),
        ("w4", [("No One", " ")]),
    ]
    records = spark.createDataFrame([(w, [(n, None) for n, _ in slots], [o for _, o in slots] if w != "w3" else None) for w, slots in rows], RECORD)
    counts = spark.createDataFrame([("w1", 5), ("w2", 1), ("w3", 0), ("w4", 2)], "work_id string, citation_count long")
    got = sorted((r.orcid or "", len(r.author_ids), r.paper_count, r.total_citations, r.person_id[:6]) for r in people.resolve_authors(records, counts).collect())
    assert got == [("", 1, 1, 0, "name:" + got[0][4][5]), ("", 1, 1, 2, "name:" + got[1][4][5]), ("0000-000X", 2, 3, 6, "orcid:"), ("1", 1, 1, 5, "orcid:"), ("2", 1, 1, 1, "orcid:")]


def test_co_authors(spark):
    works = spark.createDataFrame([("w1", 2019), ("w2", 2021), ("w3", None)], "work_id string, year int")
    slots = spark.createDataFrame([("w1", a) for a in "XYZ"] + [("w2", a) for a in "XYY"] + [("w3", a) for a in "YZ"], "work_id string, author_id string")
    got = {tuple(r) for r in people.collaboration_network(works, slots).collect()}
    assert got == {("X", "Y", 2, 2019, 2021), ("X", "Z", 1, 2019, 2019), ("Y", "Z", 2, 2019, 2019)}
