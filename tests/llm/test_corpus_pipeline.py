import corpus_pipeline


def test_stages_keep_clean_documents_once(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        assert before * 0.5 < docs.count() <= before
    assert docs.count() < before
    mixed = corpus_pipeline.run(spark, folder)
    positions = [r.position for r in mixed.select("position").collect()]
    assert positions == sorted(positions) and positions[0] < 0.01
    assert {r.doc_id for r in mixed.select("doc_id").collect()} <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert mixed.groupBy("doc_id").count().agg({"count": "max"}).first()[0] <= 3


def test_mix_keeps_columns_with_names_of_its_own(spark):
    rows = [(i, f"s{i % 2}", "a few words", -i, "u") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, Position long, use string")
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == [*docs.columns, "use_", "position_"]
    assert all(r.Position == -r.doc_id and 0 <= r.position_ <= 1 for r in mixed.collect())
    assert corpus_pipeline.mix(spark, docs.limit(0), "").count() == 0


def test_stages_tell_rows_with_odd_ids_apart(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    # Made up for the test: sentences of numbered words, some under repeated or missing ids.
    text = lambda n: " ".join(f"word{n}x{i}" for i in range(60))
    rows = [
        (1, text(1), "a"), (1, text(1), "b"), (1, text(2), "c"), (9, text(2), "d"),
        (None, text(3), "e"), (None, text(3), "f"), (None, text(4), "g"), (None, text(4) + " more", "h"),
        (5, text(5), "i"), (5, text(4) + " again", "j"), (6, None, "k"), (7, "", "l"), (8, "w " * 200_000, "m"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").selectExpr("*", "'s' AS source")
    left = lambda df: {r["row"] for r in df.collect()}
    assert left(corpus_pipeline.drop_toxic(spark, docs, folder)) == set("abcdefghijklm")
    exact = left(corpus_pipeline.drop_copies(spark, docs, folder))
    assert len(exact & set("ab")) == len(exact & set("ef")) == 1 and exact - set("abef") == set("dghijlm")
    near = left(corpus_pipeline.drop_near_copies(spark, docs, folder))
    assert [len(near & set(group)) for group in ("ab", "cd", "ef", "ghj", "i", "k", "l", "m")] == [1] * 8
    assert left(corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)) == set("abcdefghijklm")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_benchmark_leaks_go_without_the_other_texts_of_their_id(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first()["text"]
    docs = spark.createDataFrame([(1, f"before {item} after"), (1, "clean"), (None, item), (None, "also clean")], "doc_id long, text string")
    assert {r.text for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).collect()} == {"clean", "also clean"}
