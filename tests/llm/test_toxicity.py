import random

import numpy as np
from pyspark.sql import functions as F

from paperlake.llm.queries import document_toxicity, table
from paperlake.llm.toxicity import ToxicTagger, marginals, toxic_spans


def test_marginals_equal_plain_forward_backward():
    rng = np.random.default_rng(1)
    tagger = ToxicTagger(np.zeros(0, np.uint64), np.zeros(0), -1.5, np.array([[0.7, -0.4], [-0.2, 0.9]]))
    moves = np.exp(tagger.transitions)
    emissions, positions, first, lengths, want = [], [], [0], [], []
    for length in (1, 2, 7, 30, 200):
        scores = np.full(length, tagger.bias)
        own = np.sort(rng.choice(length, max(1, length // 9), replace=False))
        scores[own] = rng.normal(0, 3, len(own))
        out = np.stack([np.ones(length), np.exp(scores)], axis=1)
        ahead, back = out.copy(), np.ones((length, 2))
        for t in range(1, length):
            ahead[t] = (ahead[t - 1] @ moves) * out[t]
            ahead[t] /= ahead[t].sum()
        for t in range(length - 2, -1, -1):
            back[t] = moves @ (back[t + 1] * out[t + 1])
            back[t] /= back[t].sum()
        both = ahead * back
        want.append((both[:, 1] / both.sum(axis=1))[own])
        emissions.append(scores[own])
        positions.append(own)
        first.append(first[-1] + len(own))
        lengths.append(length)
    got = marginals(tagger, np.concatenate(emissions), np.concatenate(positions), np.array(first), np.array(lengths))
    assert np.allclose(got, np.concatenate(want), atol=1e-9)


def made_up_documents(n=600):
    """Random syllables; 'zorg...' and 'brill...' stand in for abusive words."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ta", "ne", "ri", "so", "lu", "é"]) for _ in range(rng.randrange(2, 5)))
    docs = []
    for i in range(n):
        words, toxic = [word() for _ in range(rng.randrange(3, 80))], int(rng.random() < 0.3)
        for _ in range(toxic * rng.randrange(1, 4)):
            words[rng.randrange(len(words))] = rng.choice(["Zorg", "brill"]) + word() + rng.choice(["", "!", ","])
        docs.append((i, " ".join(words), toxic))
    return docs


def test_held_out_accuracy_and_spans(spark):
    made = made_up_documents()
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in made], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, x) for i, _, x in made], "doc_id long, toxic int")
    truth, text = {i: x for i, _, x in made}, {i: t for i, t, _ in made}
    rows = toxic_spans(docs, labels, F.col("doc_id") % 2 == 0).collect()
    held = [r for r in rows if r.doc_id % 2]
    assert sum((r.score >= 0.5) == truth[r.doc_id] for r in held) >= 0.98 * len(held)
    words = {text[r.doc_id][s.start:s.start + s.length][:4] for r in rows for s in r.spans}
    assert words == {"Zorg", "bril"}


def test_odd_rows(spark):
    made = made_up_documents(200)
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([*[(i, t) for i, t, _ in made], (1000, None), (1001, ""), (None, "zorgta"), (0, made[0][1])], schema)
    labels = spark.createDataFrame([*[(i, x) for i, _, x in made], (3, None), (None, 1)], "doc_id long, toxic int")
    rows = toxic_spans(docs, labels, F.lit(True)).collect()
    assert len(rows) == 204 and {r.score for r in rows if r.doc_id in (1000, 1001)} == {0.0}
    assert {r.score for r in toxic_spans(docs, labels.where("toxic = 0"), F.lit(True)).collect()} == {0.0}
    assert toxic_spans(docs.limit(0), labels, F.lit(True)).count() == 0


def test_words_that_clean_documents_hold_by_chance_count_when_repeated(spark):
    """Made-up texts: all toxic ones repeat 'zorg...', and every eighth clean one holds it once."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice(["ta", "ne", "ri", "so", "lu", "é"]) for _ in range(rng.randrange(2, 5)))
    rows = []
    for i in range(1200):
        words, toxic = [word() for _ in range(rng.randrange(60, 300))], int(i % 6 == 0)
        for _ in range(max(2, len(words) // 40) if toxic else int(i % 8 == 1)):
            words[rng.randrange(len(words))] = "zorg" + word()
        rows.append((i, " ".join(words), toxic))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = {r.doc_id: r for r in toxic_spans(frame.drop("toxic"), frame.select("doc_id", "toxic"), F.col("doc_id") % 5 > 0).collect()}
    held = [(toxic, got[i]) for i, _, toxic in rows if i % 5 == 0]
    assert sum(r.score >= 0.5 for toxic, r in held if toxic) >= 0.95 * sum(toxic for toxic, _ in held)
    assert sum(r.score >= 0.5 for toxic, r in held if not toxic) <= 0.02 * len(held)
    assert all(bool(r.spans) == (r.score >= 0.5) for _, r in held)


def test_held_out_recall_in_every_language(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    truth = table(spark, folder, "labels").where("toxic is not null").select("doc_id", "toxic")
    held = document_toxicity(spark, folder).where("held_out").join(truth, "doc_id").join(table(spark, folder, "documents").select("doc_id", "lang"), "doc_id")
    rows = held.groupBy("lang", "toxic").agg(F.avg("predicted").alias("share")).collect()
    share = {(r.lang, r.toxic): r.share for r in rows}
    assert len(share) == 8 and all(s >= 0.9 if toxic else s <= 0.03 for (_, toxic), s in share.items()), share
