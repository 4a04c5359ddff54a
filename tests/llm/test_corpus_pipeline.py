import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_others(spark, tmp_path):
    # Invented documents: three plain ones, a copy, one without letters, a benchmark text and an address.
    plain = [" ".join(f"{a}{b}{c}" for b in "aeiou" for c in ("th", "nd", "er")) for a in ("b", "k", "m")]
    exam = "who was the first of all the kings that ruled over this land"
    rows = [(0, plain[0]), (1, plain[1]), (2, plain[2] + " write to someone@mail.example"), (3, plain[0]), (4, "12 34"), (5, None), (6, exam)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q", exam)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(kept) == {0, 1, 2}
    assert kept[0].text == plain[0] and kept[2].text.endswith("write to [email]")
    assert all(r.exact and r.token_ids and r.n_chars == len(r.text) for r in kept.values())


def test_stages_run_on_an_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    empty.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_texts_with_a_similarity_of_four_fifths_are_near_duplicates(spark):
    # Invented words; two of a hundred are changed in the copy, which leaves 86 of 106 runs in common.
    words = [f"w{i}" for i in range(100)]
    copy = [*words[:30], "changed", *words[31:60], "changed", *words[61:]]
    docs = spark.createDataFrame([(0, " ".join(words)), (1, " ".join(copy)), (2, "another text")], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect()} == {0, 2}


def test_columns_that_stages_also_make_and_null_ids_stay_as_they_are(spark, tmp_path):
    # Invented documents with an address each; two have no id and two share one.
    words = [[f"{a}{b}{c}{i}" for a in "bkm" for b in "aeiou" for c in ("th", "nd")] for i in range(5)]
    rows = [(i, " ".join([*w, f"to a{w[0]}@mail.example"]), None, "web", 1, 0.123, 7, "own", "x") for i, w in zip((None, None, 3, 3, 4), words)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, score double, n_words int, hits string, lang_pred string"
    docs = spark.createDataFrame([*rows, (9, "Plain words only, in English.", "en", "web", 3, 0.5, 1, "own", "x")], columns)
    benchmark = spark.createDataFrame([], "item_id string, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in columns.split(", ")]
        docs = spark.createDataFrame(docs.collect(), columns)
    kept = docs.where("source = 'web' and doc_id is null or doc_id < 9").collect()
    assert len(kept) == 5 and all(r.text.endswith("to [email]") for r in kept)
    assert {(r.score, r.n_words, r.hits, r.lang_pred, r.lang) for r in kept} == {(0.123, 7, "own", "x", "en")}
