"""Held-out accuracy of the toxicity and language models, and their answers to odd rows."""

from __future__ import annotations

from panelkit.llm.language import document_languages, identify_languages
from panelkit.llm.toxicity import document_toxicity, score_toxicity


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits >= 0.85 * sum(r.toxic for r in rows)
    assert hits >= 0.95 * sum(r.predicted for r in rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_toxicity_of_odd_rows_and_labels(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (None, "calm words", 0.5), (2, "calm words", None)], "doc_id long, text string, score double")
    for labels in ([], [(2, 1)], [(1, 0), (2, None), (None, 1)]):
        rows = score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
        assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).where("held_out").join(known, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.995 * len(rows)


def test_languages_of_odd_rows(spark):
    known = spark.createDataFrame([(i, t, l, 1) for i, (t, l) in enumerate([("the cat and the hat", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("x", None)] * 6)], "doc_id long, text string, lang string, score int")
    docs = spark.createDataFrame([(1, None), (2, "12 !? "), (None, "the hat"), (3, "Die KATZE"), (3, "日本語"), (4, "😀 🎉 12")], "doc_id long, text string")
    rows = [(r.doc_id, r.lang_pred) for r in identify_languages(docs, known).collect()]
    assert rows[:4] == [(1, "und"), (2, "und"), (None, "en"), (3, "de")] and rows[4][1] in ("en", "de") and rows[5] == (4, "und")
    assert {r.lang_pred for r in identify_languages(docs, known.limit(0)).collect()} == {"und"}
