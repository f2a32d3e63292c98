import random

from paperlake.llm.spelling import near_pairs, spelling_variants, text_words


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def made_up_words(seed, count, letters="abé", longest=8):
    rng = random.Random(seed)
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randrange(1, longest))) for _ in range(count)})


def test_composed_acceptor_finds_each_near_pair_once():
    for seed in range(20):
        words = made_up_words(seed, 60)
        got = [tuple(sorted(p)) for p in near_pairs(words)]
        assert sorted(got) == [(a, b) for i, a in enumerate(words) for b in words[i + 1:] if one_edit(a, b)]


def plain_variants(counts):
    """The expected rows by comparing all words with each other."""
    rows, form = {}, {}
    for w, n in counts.items():
        near = sorted((v for v in counts if one_edit(w, v)), key=lambda v: (-counts[v], v))
        form[w] = near[0] if near and counts[near[0]] >= 2 * n else None
        rows[w] = [form[w], None, n, len(near), counts.get(form[w])]
    for w in rows:
        root = w
        while form[root]:
            root = form[root]
        rows[w][1] = root
    return {w: tuple(r) for w, r in rows.items()}


def test_equals_plain_comparison(spark):
    rng = random.Random(5)
    counts = {w: rng.choice([1, 2, 3, 4, 8, 9, 20, 50, 120]) for w in made_up_words(3, 700, "abcé", 10)}
    words = spark.createDataFrame([(w, 1) for w, n in counts.items() for _ in range(n)], "word string, n int")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(words).collect()}
    assert got == plain_variants({w: n for w, n in counts.items() if len(w) >= 5 and n >= 3})
    assert any(r[0] != r[1] and r[0] for r in got.values())


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Ab-cd ÀBĀx 3é"), (1, "Ab"), (None, "z"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.word) for r in text_words(docs).collect()) == [(0, "z"), (1, "ab"), (1, "ab"), (1, "cd"), (1, "x"), (1, "Àb"), (1, "é")]


def test_odd_words(spark):
    long = "ab" * 20_000
    rows = [(w,) for w in [long, long + "c", None, "", "lonely"] for _ in range(3)] + [(long,)] * 3
    got = {r.word: r for r in spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    assert len(got) == 3 and got[long + "c"].root == long and got["lonely"].n_near == 0
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
