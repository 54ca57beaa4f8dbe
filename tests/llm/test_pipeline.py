"""The whole corpus pipeline on a small made-up corpus with nulls, repeated rows and an extra column."""

from __future__ import annotations

import random

import corpus_pipeline

DRAW = random.Random(4)
WORDS = ["".join(DRAW.choices("abcdefghij", k=6)) for _ in range(150)]


def prose(n: int) -> str:
    return " ".join(DRAW.choices(WORDS, k=n))


def test_each_stage_drops_its_own_documents_and_keeps_the_rest(spark, tmp_path):
    item, copied = prose(30), prose(90)
    # made-up insults and a made-up address
    texts = {i: prose(40) + (" zzgrub zzvile zzscum" if i % 4 == 0 else "") for i in range(200)}
    texts |= {301: copied, 302: copied + " end", 303: f"{prose(9)} {item}", 304: f"{prose(9)} a.b@mail.example.com {prose(9)}", 305: None, 306: ""}
    rows = [(i, t, "en", None, 0, i) for i, t in texts.items()] + [(304, texts[304], "en", None, 0, 304), (None, prose(20), None, "s", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, carried int")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 200)], "doc_id long, toxic int")
    bench = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    for name, table in {"documents": docs, "labels": labels, "benchmark": bench}.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    clean = [i for i in range(200) if i % 4]
    assert sorted(r.doc_id or -1 for r in out) == [-1, *clean, 301, 304, 305, 306]
    assert "[ email ]" in next(r.decoded for r in out if r.doc_id == 304)

    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    row = kept.where("doc_id = 304").first()
    assert row.carried == 304 and row.n_chars == len(row.text) and "@" not in row.text
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_near_copies_from_four_fifths_on_are_dropped(spark, tmp_path):
    words = [f"w{i}" for i in range(104)]
    # 90 of 110 runs of five words are shared: a similarity of 0.82
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:94] + [f"v{i}" for i in range(10)]))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()] == [1]
