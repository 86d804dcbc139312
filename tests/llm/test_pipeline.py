"""Stages of the corpus pipeline on rows that lack a label or an id."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def test_texts_stay_where_no_language_can_be_learned(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "日本語", None), (3, "12 34", None), (4, None, "en")], SCHEMA)
    kept = corpus_pipeline.keep_identified(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == [(1, "some words", "und"), (2, "日本語", "und")]


def test_texts_in_another_language_than_their_label_are_dropped(spark):
    # Made-up sentences; number 100 repeats an English one under a German label, 101 has no label.
    english, german = "the weather was good and they went to the house", "das wetter war gut und sie gingen zu dem haus"
    rows = [(i, f"{german if i % 2 else english} {'abcdefghij'[i % 10] * 3}", "de" if i % 2 else "en") for i in range(60)]
    docs = spark.createDataFrame([*rows, (100, rows[0][1], "de"), (101, f"{english} today", None)], SCHEMA)
    kept = {r.doc_id: r.lang for r in corpus_pipeline.keep_identified(spark, docs, "").collect()}
    assert kept == {i: lang for i, _, lang in rows} | {101: "en"}


def test_only_near_duplicates_are_dropped(spark):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(50)) for name in ("oak", "elm", "fir", "ash"))
    rows = [(None, one, "en"), (None, two, "en"), (None, two, None), (7, three, "en"), (7, four, "en"), (7, four, "en"), (8, three, "en"),
            (None, four, "en")]
    kept = corpus_pipeline.keep_first_copies(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, one), (0, two), (7, three), (7, four)])


def test_all_stages_keep_clashing_and_odd_columns(spark, tmp_path):
    words = " ".join(f"word{i}" for i in range(60))
    exam = " ".join(f"exam{i}" for i in range(12))
    texts = [words, words, f"{words.replace('word', 'term')} {exam} mail me at someone@example.org", "", None, "日本語 text"]
    schema = ("doc_id long, text string, lang string, source string, n_chars long, _id string, _hash long, _row int, _words string, "
              "_found map<string,int>")
    docs = spark.createDataFrame([(i, t, None, "site", 0, "id", i, i, "w", {"k": i}) for i, t in enumerate(texts)], schema)
    spark.createDataFrame([(1, exam)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for place, some in (("full", docs), ("none", docs.limit(0))):
        rows = some
        for name, stage in corpus_pipeline.STAGES:
            stage(spark, rows, str(tmp_path)).write.parquet(str(tmp_path / place / name))
            rows = spark.read.parquet(str(tmp_path / place / name))
            if name != "packing":
                assert rows.columns == docs.columns
        if place == "none":
            assert rows.count() == 0
    kept = {r.doc_id: r for r in spark.read.schema(schema).parquet(str(tmp_path / "full" / "personal_data")).collect()}
    assert sorted(kept) == [0, 2, 5] and kept[2]["_found"] == {"k": 2} and kept[2]["_id"] == "id"
    assert "exam" not in kept[2].text and kept[2].text.endswith("mail me at <EMAIL>") and kept[2].n_chars == len(kept[2].text)
