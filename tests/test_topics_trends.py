import pytest
from pyspark.sql import functions as F

from paperlake.operators import text, topics

TREND_SCHEMA = "year int, topic_id int, label string, paper_count bigint, total_papers bigint, topic_share double"


def _trends(spark, rows):
    return spark.createDataFrame(rows, TREND_SCHEMA)


def test_label_topics_filters_and_falls_back(spark):
    terms = spark.createDataFrame(
        [(0, 0, "the", 0.5), (0, 1, "cat", 0.3), (0, 2, "neural", 0.2),
         (1, 0, "and", 0.5), (1, 1, "new", 0.3), (1, 2, "big", 0.1), (1, 3, "old", 0.1)],
        "topic_id int, rank int, term string, weight double",
    )
    got = {r.topic_id: r for r in topics.label_topics(terms, ["the", "and"]).collect()}
    assert got[0].label == "Neural" and [t.term for t in got[0].top_terms] == ["neural"]
    assert [t.term for t in got[1].top_terms] == ["and", "new", "big"] and got[1].label == "And"


def test_topic_count_rule():
    assert text.topic_count(150, 20) == 7
    assert text.topic_count(60, 10) == 5
    assert text.topic_count(400, 20) == 20


def test_tokens_split_accents_and_keep_repeats(spark):
    df = spark.createDataFrame([("w", 2020, "Café rewh rewh de xyz " + "abc " * 30)], "work_id string, year int, abstract string")
    row = text.tokenize_abstracts(df, ["xyz"]).first()
    assert row.tokens[:3] == ["caf", "rewh", "rewh"] and "xyz" not in row.tokens and "de" not in row.tokens


def test_tokens_are_extracted_from_texts_rather_than_split(spark, capsys):
    """Splitting by a pattern takes Spark several times as long. The texts are made up."""
    import re

    texts = ["", "a-b", "--The  cats_9, caf\u00e9 THE cat;", " \u0130stanbul and\nK\u00f6ln ", "it's 3.1415 or 2,718", "x" * 40 + "_", None]
    tokens = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", "t", text.abstract_tokens(F.col("t"), ["the", "and"]).alias("tokens"))
    for row in tokens.collect():
        lowered = None if row.t is None else re.split("[^A-Za-z0-9_]+", row.t.lower())
        assert row.tokens == (None if lowered is None else [t for t in lowered if len(t) >= 3 and t not in ("the", "and")])
    tokens.explain()
    assert "split(" not in capsys.readouterr().out


def test_lda_recovers_planted_groups(spark):
    import random

    rnd = random.Random(7)
    groups = [["alpha%d" % i for i in range(8)], ["beta%d" % i for i in range(8)], ["gamma%d" % i for i in range(8)]]
    rows = []
    for d in range(150):
        g = groups[d % 3]
        rows.append((f"w{d}", 2020, [rnd.choice(g) for _ in range(40)]))
    tokens = spark.createDataFrame(rows, "work_id string, year int, tokens array<string>")
    vocab = text.build_vocabulary(tokens, 1000, 2, 0.9)
    model = topics.fit_model(tokens, vocab, k=3, max_iter=30, seed=1)
    assert model.k == 3
    terms = topics.topic_terms(model).collect()
    per_topic = {}
    for r in terms:
        per_topic.setdefault(r.topic_id, []).append(r)
    assert len(per_topic) == 3
    for rs in per_topic.values():
        ws = [r.weight for r in sorted(rs, key=lambda r: r.rank)]
        assert all(0 < w <= 1 for w in ws) and ws == sorted(ws, reverse=True) and sum(ws) <= 1 + 1e-9
    assigned = topics.assign_topics(model, tokens).collect()
    assert len(assigned) == 150 and all(1 / 3 - 1e-9 <= r.topic_score <= 1 for r in assigned)
    majority = 0
    for rs in per_topic.values():
        prefixes = [r.term[:4] for r in rs[:8]]
        majority += max(prefixes.count(p) for p in set(prefixes)) > len(prefixes) / 2
    assert majority >= 2


def test_topics_do_not_depend_on_partitions(spark):
    rows = [(f"w{d}", 2020, [f"{'abc'[d % 3]}{(d * i) % 7}" for i in range(1, 30)] if d % 10 else None) for d in range(90)]
    tokens = spark.createDataFrame(rows, "work_id string, year int, tokens array<string>")
    vocab = text.build_vocabulary(tokens, 1000, 2, 0.9)
    one, many = (topics.fit_model(tokens.repartition(n, "work_id"), vocab, k=4, max_iter=25) for n in (1, 5))
    assert one.shares == pytest.approx(many.shares, rel=1e-6)
    scores = {r.work_id: (r.topic_id, r.topic_score) for r in topics.assign_topics(one, tokens).collect()}
    assert len(scores) == 90 and scores["w0"] == (0, 1 / one.k)
