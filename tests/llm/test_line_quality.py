import random

import numpy as np
from pyspark.sql import functions as F

from paperlake.llm.line_quality import LineTagger, line_features, line_marginals, line_quality
from paperlake.llm.queries import document_quality, table
from paperlake.llm.shingles import text_bytes


def test_marginals_equal_plain_forward_backward():
    rng = np.random.default_rng(4)
    lengths = [1, 2, 9, 1, 40, 300]
    first = np.concatenate([[0], np.cumsum(lengths)])
    tagger = LineTagger(rng.normal(0, 2, first[-1]), np.array([[0.9, -0.6], [-0.3, 0.8]]))
    good, joint = line_marginals(tagger, np.arange(first[-1])[:, None], first)
    moves = np.exp(tagger.transitions)
    for a, b in zip(first[:-1], first[1:], strict=True):
        emit = np.stack([np.ones(b - a), np.exp(tagger.weights[a:b])], axis=1)
        ahead, back = emit.copy(), np.ones((b - a, 2))
        for t in range(1, b - a):
            ahead[t] = (ahead[t - 1] @ moves) * emit[t]
            ahead[t] /= ahead[t].sum()
        for t in range(b - a - 2, -1, -1):
            back[t] = moves @ (back[t + 1] * emit[t + 1])
            back[t] /= back[t].sum()
        both = ahead * back
        want = both[:, 1] / both.sum(axis=1)
        assert np.allclose(good[a:b], want)
        assert np.allclose(joint[a:b - 1].sum(axis=2)[:, 1], want[:-1]) and not joint[b - 1].any()


def test_lines_and_their_neighbours():
    features, length, first = line_features(*text_bytes(_arrow(["ab CD\n\nx", None, "", "ab CD"])))
    assert length.tolist() == [5, 0, 1, 0, 0, 5] and first.tolist() == [0, 3, 4, 5, 6]
    kinds = features.shape[1] // 3
    own, after = features[:, :kinds] % 16, features[:, 2 * kinds:] % 16
    assert (own[0] == own[5]).all() and (after[0] == own[1]).all() and (after[2] == 15).all()


def _arrow(texts):
    import pyarrow as pa

    return pa.array(texts, pa.string())


def made_up_documents(n=500):
    """Made-up texts: good lines of plain syllables; bad documents have mostly lines of shouted ones."""
    rng = random.Random(8)
    line = lambda: " ".join("".join(rng.choice(["ta", "ne", "ri", "so", "é"]) for _ in range(rng.randrange(1, 5))) for _ in range(rng.randrange(4, 20)))
    docs = []
    for i in range(n):
        good = int(rng.random() < 0.7)
        docs.append((i, "\n".join(line() if good or k == 0 else line().upper() + "!!" for k in range(rng.randrange(2, 9))), good))
    return docs


def test_held_out_accuracy_and_bad_lines(spark):
    made = made_up_documents()
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in made], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in made], "doc_id long, quality int")
    got = {r.doc_id: r for r in line_quality(docs, labels, F.col("doc_id") % 2 == 0).collect()}
    held = [(text, good, got[i]) for i, text, good in made if i % 2]
    assert sum((r.score >= 0.5) == good for _, good, r in held) >= 0.98 * len(held)
    tags = [(k in r.bad_lines) == line.endswith("!!") for text, _, r in held for k, line in enumerate(text.split("\n"))]
    assert sum(tags) >= 0.98 * len(tags)


def test_odd_rows(spark):
    made = made_up_documents(150)
    docs = spark.createDataFrame([*[(i, t) for i, t, _ in made], (900, None), (901, ""), (None, "TA!!"), (0, made[0][1]), (902, "ta\n" * 300_000)], "doc_id long, text string")
    labels = spark.createDataFrame([*[(i, q) for i, _, q in made], (3, None), (None, 1)], "doc_id long, quality int")
    rows = line_quality(docs, labels, F.lit(True)).collect()
    assert len(rows) == 155 and all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if r.doc_id in (900, 901)}) == 1
    assert {r.score for r in line_quality(docs, labels.where("quality = 1"), F.lit(True)).collect()} == {0.5}
    assert line_quality(docs.limit(0), labels, F.lit(True)).count() == 0


def test_held_out_documents_of_the_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    truth = table(spark, folder, "labels").where("quality is not null").select("doc_id", "quality")
    rows = document_quality(spark, folder).where("held_out").join(truth, "doc_id").groupBy("quality").agg(F.avg("predicted").alias("kept")).collect()
    kept = {r.quality: r.kept for r in rows}
    assert kept[1] >= 0.98 and kept[0] <= 0.1
