import random

from paperlake.llm.contamination import contaminated

from .test_near_duplicates import shingles


def test_pairs_equal_brute_force(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    items = [[word() for _ in range(rng.choice([1, 4, 5, 9, 30, 90]))] for _ in range(40)]
    docs = []
    for i in range(60):
        text = [word() for _ in range(rng.choice([0, 50, 3000]))]
        for item in rng.sample(items, 2):
            quoted = [word() if rng.random() < rng.choice([0, 0.03]) else w for w in item]
            at = rng.randrange(len(text) + 1)
            text[at:at] = quoted
        docs.append((i, " ".join(text).upper()))
    docs += [(100, None), (101, ""), (102, " ".join(items[0]))]
    rows = [(i, " ".join(t)) for i, t in enumerate(items)] + [(900, None), (901, " "), (902, " ".join(items[3]))]
    want = set()
    for d, text in docs:
        whole = {size: shingles(text, size) for size in range(1, 6)}
        for i, t in rows:
            size = max(1, min(5, len((t or "").split())))
            own = shingles(t, size)
            if own and len(own & whole[size]) >= 0.8 * len(own):
                want.add((d, i))
    assert len(want) > 40
    documents = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*rows, rows[0]], "item_id long, text string")
    for block_chars in (10**6, 2000):
        got = [(r.doc_id, r.item_id) for r in contaminated(documents, benchmark, block_chars=block_chars).collect()]
        assert sorted(got) == sorted(want)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert contaminated(docs.limit(0), items).count() == 0
    assert contaminated(docs, items.limit(0)).count() == 0
    assert contaminated(docs, items).first().containment == 1.0


def test_short_items_are_found_inside_longer_documents(spark):
    docs = spark.createDataFrame([(1, "they say that Two Words are enough here"), (2, "two other words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "two words"), (2, "enough"), (3, "that two words are")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in contaminated(docs, items).collect()) == [(1, 1), (1, 2), (1, 3)]
