"""Importance weights, noise and exact ranks against a plain version that cuts and sorts everything at once."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from panelkit.llm import importance
from panelkit.llm.importance import importance_sample

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text: str | None) -> list[int]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return [zlib.crc32(r.encode()) % 10000 for r in runs]


def plain(documents: list[tuple], target: list[str], percent: int, min_words: int) -> dict:
    s, t = (Counter(b for text in texts for b in features(text)) for texts in ([d[1] for d in documents], target))
    S, T = s.total() + 10000, t.total() + 10000
    gain = [math.floor(1000 * math.log((t[b] + 1) * S / ((s[b] + 1) * T))) for b in range(10000)]
    rows = {}
    for i, text in documents:
        found = features(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i, text in documents if len(WORD.findall((text or "").lower())) >= min_words), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[: len(able) * percent // 100], 1):
        rows[i][3] = rank
    return rows


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    words = ["Tree", "river", "straße", "ÄRGER", "x9", "a", "日本語", "Z" * 70, "q" * 200, "one-two", "it's", "end.", " ", "\x00", "12"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(600)]
    return texts + [None, "", " ", "w" * 100_000, "Tree river " * 30_000, *texts[:50]]


def test_weights_scores_and_ranks_match_the_plain_version(spark, monkeypatch):
    monkeypatch.setattr(importance, "SAMPLES", 100)
    texts = made_up_texts()
    rows = list(zip(random.Random(1).sample(range(10**9), len(texts)), texts))
    target = [t for t in texts[:40] if "river" in t] + [None]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, rank int").repartition(5)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (5, 60, 100):
        out = {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in importance_sample(df, goal, percent).collect()}
        assert out == plain(rows, target, percent, 20)


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    text = "word " * 25
    df = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    out = importance_sample(df, df.where("false"), percent=100).collect()
    assert sorted(r.rank for r in out if r.doc_id is not None) == [1, 2, 3]
    assert [(r.score, r.rank) for r in out if r.doc_id is None] == [(None, None)]
    assert importance_sample(df.where("false"), df).count() == 0
