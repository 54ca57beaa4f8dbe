"""Shards by weighted draws: exact numbering, shares by weight, and movement only where weights change."""

from __future__ import annotations

import zlib

import numpy as np

from panelkit.llm.sharding import assign_shards, even_tree, place, weight_of, with_another_shard, write_shards

KEYS = np.random.default_rng(3).integers(0, 1 << 63, 40_000, dtype=np.uint64)


def test_shards_receive_rows_by_weight():
    tree = {"a": {"r": {0: 1.0, 1: 3.0}}, "b": {"s": {2: 2.0}, "t": {3: 2.0, 4: 0.0}}}
    shares = np.bincount(place(KEYS, tree), minlength=5) / len(KEYS)
    assert weight_of(tree) == 8 and np.abs(shares - np.array([1, 3, 2, 2, 0]) / 8).max() < 0.01


def test_another_shard_takes_rows_only_into_itself():
    tree = even_tree(16)
    for _ in range(3):
        grown = with_another_shard(tree)
        before, after = place(KEYS, tree), place(KEYS, grown)
        moved = before != after
        assert set(after[moved]) == {before.max() + 1} and abs(moved.mean() * (before.max() + 2) - 1) < 0.1
        tree = grown


def test_changed_weights_move_rows_only_between_subtrees_that_changed():
    tree = even_tree(16)
    heavier = tree | {"region 0": tree["region 0"] | {"rack 1": {s: 2.0 for s in range(4, 8)}}}
    before, after = place(KEYS, tree), place(KEYS, heavier)
    moved = before != after
    assert moved.any() and after[moved].max() < 8  # only the heavier region receives rows
    assert before[(before < 8) & moved].max() < 4 and after[(before < 8) & moved].min() >= 4  # inside it, only the heavier rack


def test_every_row_gets_a_slot_of_its_own(spark):
    texts = ["", "same text", "same text", "é" * 50_000, None]
    rows = [(i, texts[i % 5], i) for i in range(500)] + [(7, "again", 0), (7, "again", 0), (None, "no id", 1), (None, None, 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard long").repartition(7)
    tree = even_tree(3)
    out = assign_shards(df, tree, with_another_shard(tree)).toPandas()
    assert len(out) == len(rows)
    for _, group in out.groupby("shard"):
        assert sorted(group.slot) == list(range(len(group)))
    assert out[out.doc_id == 7].shard.nunique() == 1 and set(out.grown_shard[out.grown_shard != out.shard]) == {3}
    text = {i: (t or "").encode() for i, t, _ in rows[:500] if i != 7}
    known = out[out.doc_id.isin(list(text))]
    assert all((r.size_, r.text_crc32) == (len(text[r.doc_id]) + 1, zlib.crc32(text[r.doc_id])) for r in known.rename(columns={"size": "size_"}).itertuples())
    assert assign_shards(df.where("false"), tree).count() == 0


def test_files_hold_the_rows_of_their_shard(spark, tmp_path):
    df = spark.range(300).selectExpr("id AS doc_id", "repeat('x', int(id)) AS text")
    write_shards(df, even_tree(5), f"{tmp_path}/shards", files_per_shard=2)
    written = {r.doc_id: r.shard for r in spark.read.parquet(f"{tmp_path}/shards").collect()}
    assert written == {r.doc_id: r.shard for r in assign_shards(df, even_tree(5)).collect()}
