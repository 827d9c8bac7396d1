"""Stages of the corpus pipeline on small tables.  Texts, credentials and benchmark items are made up for the tests."""

import pytest

import corpus_pipeline

ITEM = "which of the following rivers flows through the old town hall of the city before it meets the sea"
#: Names that operators use for columns of their own.
NAMES = ["score", "lang_pred", "matches", "_row", "_spans", "ids", "row", "key", "spans", "place", "component_id"]


def documents(spark):
    texts = ["a first text of plain words about the weather", "a first text of plain words about the weather", "12 + 3", None,
             f"some words before. {ITEM.upper()} and after", "login with token=abcdefghijkl9999 please", "something else entirely is written here"]
    rows = [(i, text, "en" if i % 2 else None, len(text or ""), *[f"{name}{i}" for name in NAMES]) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, " + ", ".join(f"{c} string" for c in NAMES))


@pytest.fixture
def folder(spark, tmp_dir):
    documents(spark).coalesce(1).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    return tmp_dir


def test_each_stage_does_its_part_and_keeps_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {"language": {0, 1, 4, 5, 6}, "near_duplicates": {0, 2, 3, 4, 5, 6}, "decontamination": {0, 1, 2, 3, 5, 6},
            "secrets": set(range(7)), "tokens": set(range(7))}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns if name != "tokens" else found.columns == [c for c in docs.columns if c != "text"] + ["text_ids", "n_tokens"]
        rows = {r.doc_id: r for r in found.collect()}
        assert rows.keys() == kept[name]
        assert all(r[c] == f"{c}{i}" for i, r in rows.items() for c in NAMES)
        if name == "secrets":
            assert rows[5].text == "login with [secret] please" and rows[5].n_chars == 26 and rows[3].text is None
        if name == "language":
            assert {r.lang for r in rows.values()} == {"en"}


def test_whole_pipeline(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in found} == {0, 5, 6} and all(r.n_tokens * 4 == len(r.text_ids) > 0 for r in found)


def test_near_duplicates_when_scans_are_divided_differently(spark, tmp_dir):
    texts = [f"{' '.join(str(i * k * k % 9973) for k in range(1, 60))}" for i in range(1, 41)]
    rows = [(i, text) for i, text in enumerate(texts + texts[:10])]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(10).write.parquet(f"{tmp_dir}/docs")
    name, usual = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set(name, "1g")
        found = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{tmp_dir}/docs"), tmp_dir)
        spark.conf.set(name, "1k")  # as if the number of cores had changed since the first scan
        assert sorted(r.text for r in found.collect()) == sorted(texts)
    finally:
        spark.conf.set(name, usual)


def test_texts_without_letters_are_dropped_with_and_without_known_languages(spark, tmp_dir):
    texts = ["plain words", "12 + 3", "", None, "\u05d0", "..."]
    for known in (None, "en"):
        rows = spark.createDataFrame([(i, text, known) for i, text in enumerate(texts)], "doc_id long, text string, lang string")
        found = corpus_pipeline.identify_language(spark, rows, tmp_dir)
        assert found.columns == rows.columns
        assert sorted((r.doc_id, r.lang) for r in found.collect()) == [(0, known), (4, known)]
