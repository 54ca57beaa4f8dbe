"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from panelkit.llm import lexical_search
from panelkit.llm.lexical_search import best_matches

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(documents: list[tuple], items: list[tuple], best: int) -> set[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in documents]
    N, L = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = set()
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * N // max(L, 1)
            score = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)))
            if score > 0:
                scores.append((-score, i))
        rows |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)}
    return rows


@pytest.mark.parametrize("item_bytes", [1 << 19, 2000])
def test_equals_scoring_everything(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(lexical_search, "BUCKET_ROWS", 16)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
    rng = random.Random(7)
    words = [f"w{int(rng.expovariate(0.02))}" for _ in range(3000)] + ["Éa", "ÉA", "日本", "The", "the"]
    texts = [" ".join(rng.choices(words, k=int(rng.expovariate(0.02)))) for _ in range(900)]
    texts += [None, "", "...", "The " * 40_000, "rare, one-off; TERM", *texts[:30], *texts[:30]]
    documents = list(zip(rng.sample(range(10**6), len(texts)), texts))
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 40)))) for i in range(60)] + [(60, None), (61, "unheard"), (62, "off term TERM"), (63, texts[3])]
    df = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score int").repartition(3)
    out = best_matches(df, spark.createDataFrame(items, "item_id long, text string"), 10)
    assert {tuple(r) for r in out.collect()} == plain(documents, items, 10)


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "red fox"), (2, "blue")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "red"), (5, "blue"), (None, "red")], "item_id long, text string")
    out = best_matches(df, items).orderBy("rank").collect()
    assert {r.item_id for r in out} == {5} and sorted(r.doc_id for r in out) == [1, 1, 2] and [r["rank"] for r in out] == [1, 2, 3]
    assert best_matches(df.where("false"), items).count() == best_matches(df, items.where("false")).count() == 0
