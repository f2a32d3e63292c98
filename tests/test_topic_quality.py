"""Topic coherence, period trends and phrase labels against plain loops over small made-up corpora."""

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from paperlake.operators.period_trends import topic_period_trends
from paperlake.operators.topic_quality import topic_coherence

TERMS = "topic_id int, rank int, term string"


def plain_coherence(lists, terms, window=10):
    windows = [set(t[s:s + window]) for t in lists if t for s in range(max(len(t) - window, 0) + 1)]
    share = lambda *words: sum(all(w in x for w in words) for x in windows) / len(windows)
    scores = []
    for a, b in combinations(sorted(set(terms)), 2):
        both = share(a, b)
        scores.append(-1.0 if both == 0 else 1.0 if both == 1 else math.log(both / (share(a) * share(b))) / -math.log(both))
    return sum(scores) / len(scores) if scores else None


def test_coherence_equals_counting_all_windows(spark):
    rng = random.Random(1)
    lists = [[rng.choice("abcdefghij") for _ in range(rng.choice([0, 1, 5, 9, 10, 11, 30, 80]))] for _ in range(60)] + [None]
    topics = {0: ["c", "a", "b"], 1: ["j", "missing"], 2: ["a"], 3: ["a", "a", "d"]}
    tokens = spark.createDataFrame([(t,) for t in lists], "tokens array<string>")
    terms = spark.createDataFrame([(k, i, t) for k, ts in topics.items() for i, t in enumerate(ts)], TERMS)
    got = {r.topic_id: r for r in topic_coherence(tokens, terms).collect()}
    for k, ts in topics.items():
        assert got[k].terms == ts
        assert got[k].coherence == pytest.approx(plain_coherence(lists, ts)), k
    assert topic_coherence(tokens.where("tokens is null"), terms).where("coherence > -1").count() == 0


def test_planted_groups_are_more_coherent_than_mixed_ones(spark):
    rng = random.Random(2)
    groups = [[f"{g}{i}" for i in range(8)] for g in "xyz"]
    lists = [[rng.choice(groups[d % 3]) for _ in range(40)] for d in range(90)]
    terms = [(0, i, groups[0][i]) for i in range(6)] + [(1, i, groups[i % 3][i]) for i in range(6)]
    got = {r.topic_id: r.coherence for r in topic_coherence(spark.createDataFrame([(t,) for t in lists], "tokens array<string>"), spark.createDataFrame(terms, TERMS)).collect()}
    assert got[0] > 0.2 > got[1]


def plain_trends(dated, labels, months):
    """Rows by (period, topic) from a loop over the calendar; ``dated``: (date, topic) of each work."""
    number = lambda d: (d.year * 12 + d.month - 1) // months
    counts = Counter((number(d), t) for d, t in dated)
    totals = Counter(number(d) for d, _ in dated)
    year, rows, rolling = 12 // months, {}, {}
    for topic in labels:
        shares = {}
        for p in range(min(totals), max(totals) + 1):
            shares[p] = counts[p, topic] / totals[p] if totals[p] else None
            recent = [shares[q] for q in range(p - 2 * year + 1, p + 1) if shares.get(q) is not None]
            rolling[p, topic] = sum(recent) / len(recent) if recent else None
            before = rolling.get((p - year, topic))
            start = dt.date(p * months // 12, p * months % 12 + 1, 1)
            rows[start, topic] = (counts[p, topic], totals[p], shares[p], rolling[p, topic], None if before is None or rolling[p, topic] is None else rolling[p, topic] - before)
    return rows


def test_period_trends_equal_a_plain_loop(spark):
    rng = random.Random(3)
    works = [(f"w{i}", dt.date(rng.choice([2015, 2016, 2017, 2021]), rng.randrange(1, 13), rng.randrange(1, 29)) if i % 9 else None) for i in range(200)]
    topic = {w: rng.choice([0, 0, 1, 5]) for w, _ in works if rng.random() < 0.9}
    labels = {0: "Cells", 1: "Stars", 2: "Empty"}
    got = topic_period_trends(
        spark.createDataFrame(works, "work_id string, pub_date date"), spark.createDataFrame(list(topic.items()), "work_id string, topic_id int"),
        spark.createDataFrame(list(labels.items()), "topic_id int, label string"),
    ).collect()
    dated = [(d, topic[w]) for w, d in works if d and w in topic]
    for granularity, months in (("month", 1), ("quarter", 3)):
        want = plain_trends(dated, labels, months)
        rows = {(r.period_start, r.topic_id): r for r in got if r.granularity == granularity}
        assert set(rows) == set(want)
        for key, expected in want.items():
            assert tuple(rows[key][4:]) == pytest.approx(expected), key
            assert rows[key].label == labels[key[1]]


def test_period_trends_without_dated_works(spark):
    works = spark.createDataFrame([("w", None)], "work_id string, pub_date date")
    topics = spark.createDataFrame([(0, "A")], "topic_id int, label string")
    assert topic_period_trends(works, spark.createDataFrame([("w", 0)], "work_id string, topic_id int"), topics).count() == 0


def plain_phrase(abstracts, top, excluded):
    """Best (phrase, score, works) of one topic."""
    times, works = Counter(), defaultdict(set)
    for i, text in enumerate(abstracts):
        words = [(m.start(), m.end(), m.group().lower()) for m in re.finditer(r"[^\W_]+", text)]
        for size in (2, 3):
            for k in range(len(words) - size + 1):
                part = words[k:k + size]
                own = [w for *_, w in part]
                near = all(re.fullmatch(r"\s+|-", text[a[1]:b[0]]) for a, b in zip(part, part[1:], strict=False))
                if near and len(set(own)) == size and not set(own) & excluded and min(map(len, own)) >= 3 and set(own) & top:
                    times[" ".join(own)] += 1
                    works[" ".join(own)].add(i)
    good = {p for p in times if len(works[p]) >= 5}
    scored = []
    for p in good:
        size = p.count(" ") + 1
        longer = [times[q] for q in good if q.count(" ") == 2 and size == 2 and f" {p} " in f" {q} "]
        score = math.log2(size) * (times[p] - (sum(longer) / len(longer) if longer else 0))
        scored.append((-score, p))
    scored = [s for s in sorted(scored) if s[0] < 0]
    return (scored[0][1], -scored[0][0], len(works[scored[0][1]])) if scored else (None, None, 0)
