"""Toxicity of documents by a subword embedding classifier, trained in numpy.

A word is the bag of its character n-grams, each with a vector; the vectors' average goes through a
linear softmax, and both are trained together. Misspelt and inflected forms share most n-grams with
the words seen in training. A toxic document is toxic by few of its words, so training alternates
between fitting and choosing which words of the toxic documents carry the label, and a document's
score is a calibrated function of its most toxic words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.samples import fold, labelled_sample
from panelkit.llm.words import CODES, NOT_LETTERS, Words, find_words, mix, string_slices

ROWS_PER_LABEL = 2000
BUCKET_BITS = 18
DIMENSIONS = 8
TOP_WORDS = 3
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BOUNDARY = np.uint64(0xA24BAED4963EE407)


def _subwords(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of 3 to 6 bytes in each word, borders marked, and the word of each."""
    size = end - start
    first = np.cumsum(size) - size
    word = np.repeat(np.arange(len(start)), size)
    place = np.arange(len(word)) - first[word]
    code = CODES[data[start[word] + place]]
    left = size[word] - place
    begins, value = place == 0, np.zeros(len(code), np.uint64)
    buckets, owners = [], []
    for n in range(1, 7):
        m = max(len(code) - n + 1, 0)
        value = value[:m] * _STEP + code[n - 1 :]
        whole = (left[:m] >= n) if n >= 3 else (left[:m] == n) & begins[:m]
        at = np.flatnonzero(whole)
        marked = value[at] + _BOUNDARY * begins[at].astype(np.uint64) + (_BOUNDARY >> np.uint64(7)) * (left[at] == n).astype(np.uint64)
        buckets.append((mix(marked) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
        owners.append(word[at])
    return np.concatenate(buckets), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """``grams`` is each bucket's vector times the softmax weights, all that scoring needs of them."""

    grams: np.ndarray
    bias: float
    calibration: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """Log odds of each word, computed once per distinct word."""
        _, at, inverse = np.unique(words.value, return_index=True, return_inverse=True)
        bucket, owner = _subwords(words.data, words.start[at], words.end[at])
        total = np.bincount(owner, self.grams[bucket], len(at))
        return (total / np.maximum(np.bincount(owner, minlength=len(at)), 1) + self.bias)[inverse]

    def features(self, words: Words) -> np.ndarray:
        """The highest word scores of each text, then the logarithm of its length."""
        score = self.word_scores(words) if len(words.value) else np.zeros(0)
        out = np.full((len(words.first) - 1, TOP_WORDS + 1), -8.0)
        for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
            own = score[a:b]
            top = np.sort(own if len(own) <= TOP_WORDS else np.partition(own, -TOP_WORDS)[-TOP_WORDS:])[::-1]
            out[i, : len(top)] = top
            out[i, -1] = np.log1p(b - a)
        return out

    def score(self, words: Words) -> np.ndarray:
        return _sigmoid(self.features(words) @ self.calibration[:-1] + self.calibration[-1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_subwords(bucket: np.ndarray, owner: np.ndarray, toxic: np.ndarray, clean: np.ndarray, epochs: int = 8) -> tuple[np.ndarray, float]:
    """Train n-gram vectors and softmax weights together on words, each with weights for either label."""
    weight = np.minimum(toxic + clean, 20) / np.maximum(toxic + clean, 1e-9)
    toxic, clean = toxic * weight, clean * weight
    random = np.random.default_rng(3)
    vectors = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    weights, bias = random.normal(0, 1, DIMENSIONS).astype(np.float32), 0.0
    order = np.argsort(owner, kind="stable")
    bucket = bucket[order]
    size = np.bincount(owner, minlength=len(toxic))
    first = np.concatenate([[0], np.cumsum(size)])
    seen_v, seen_w = np.full(vectors.shape[0], 1e-8, np.float32), 1e-8
    for _ in range(epochs):
        for part in np.array_split(random.permutation(len(toxic)), max(len(toxic) // 1024, 1)):
            n = size[part]
            row = np.repeat(np.arange(len(part)), n)
            grams = bucket[np.repeat(first[part] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            starts = np.minimum(np.cumsum(n) - n, max(len(grams) - 1, 0))
            mean = np.add.reduceat(vectors[grams], starts) / np.maximum(n, 1)[:, None]
            chance = _sigmoid(mean @ weights + bias)
            slope = ((toxic[part] + clean[part]) * chance - toxic[part]).astype(np.float32)
            push = slope / np.maximum(n, 1)
            step_w, step_b = slope @ mean, float(slope.sum())
            touched, place = np.unique(grams, return_inverse=True)
            step_v = np.bincount(place, push[row], len(touched)).astype(np.float32)
            seen_v[touched] += step_v**2
            vectors[touched] -= (0.5 * step_v / np.sqrt(seen_v[touched]))[:, None] * weights / np.linalg.norm(weights) + 1e-4 * vectors[touched]
            seen_w += float(step_w @ step_w) + step_b**2
            weights -= 0.2 * step_w / np.sqrt(seen_w)
            bias -= 0.2 * step_b / np.sqrt(seen_w)
    return vectors @ weights, float(bias)


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the clean label weighs four times the toxic one."""
    x = np.column_stack([x, np.ones(len(x))])
    share = np.where(y == 1, 0.2 / max(y.mean(), 1e-9), 0.8 / max(1 - y.mean(), 1e-9))
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = _sigmoid(x @ beta)
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        beta -= np.linalg.solve(curve, x.T @ (share * (p - y)) + 0.1 * beta)
    return beta


def fit_toxicity(texts: pa.Array, toxic: np.ndarray, rounds: int = 3) -> ToxicityModel:
    """Fit on labelled texts. With one label or none at all every text scores that label's share."""
    if len(toxic) == 0 or toxic.min() == toxic.max():
        share = float(np.mean(toxic)) if len(toxic) else 0.0
        return ToxicityModel(np.zeros(1 << BUCKET_BITS), 0.0, np.array([0.0] * (TOP_WORDS + 1) + [60 * share - 30]))
    slices = list(string_slices(texts))
    values, holders = [], []
    for row, data, at in slices:
        words = find_words(data, at, NOT_LETTERS)
        own, code = np.unique(words.value, return_inverse=True)
        pair = np.unique(words.text_of_word() * np.int64(len(own) or 1) + code)  # a word counts once per text
        values.append(own[pair % len(own)] if len(own) else own)
        holders.append((row + pair // max(len(own), 1)).astype(np.int32))
    kinds, word, holds = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    often = holds > 1  # a word of a single text says little about others
    kept, number = often[word], np.cumsum(often) - 1
    text, word, kinds = np.concatenate(holders)[kept], number[word[kept]], kinds[often]
    buckets, owners, new = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], np.ones(len(kinds) + 1, bool)
    for _, data, at in slices:
        words = find_words(data, at, NOT_LETTERS)
        own, first = np.unique(words.value, return_index=True)
        place = np.minimum(np.searchsorted(kinds, own), max(len(kinds) - 1, 0))
        fresh = np.flatnonzero((kinds[place] == own) & new[place]) if len(kinds) else np.zeros(0, np.int64)
        new[place[fresh]] = False
        bucket, owner = _subwords(data, words.start[first[fresh]], words.end[first[fresh]])
        buckets.append(bucket.astype(np.int32))
        owners.append(place[fresh][owner].astype(np.int32))
    bucket, owner = np.concatenate(buckets), np.concatenate(owners)
    bad = toxic[text] == 1
    even = (toxic == 0).sum() / (toxic == 1).sum()
    carries = np.ones(len(word))
    clean = np.bincount(word[~bad], minlength=len(kinds)).astype(float)
    for step in range(rounds):
        blamed = np.bincount(word[bad], carries[bad], len(kinds)) * even
        spared = clean + np.bincount(word[bad], 1 - carries[bad], len(kinds)) * even
        grams, bias = _fit_subwords(bucket, owner, blamed, spared)
        score = (np.bincount(owner, grams[bucket], len(kinds)) / np.maximum(np.bincount(owner, minlength=len(kinds)), 1) + bias)[word]
        order = np.lexsort((-score, text))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order)) - np.searchsorted(text, text)[order]
        carries = np.where(place < 6, _sigmoid(score), 0.0)
    model = ToxicityModel(grams.astype(np.float32), bias, np.zeros(TOP_WORDS + 2))
    model.calibration = _fit_logistic(np.concatenate([model.features(find_words(data, at, NOT_LETTERS)) for _, data, at in slices]), toxic)
    return model


def score_toxicity(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "toxic", threshold: float = 0.7, rows_per_label: int = ROWS_PER_LABEL,
) -> DataFrame:
    """``(doc_id, score, predicted)`` for each row: chance of being toxic, and whether it reaches ``threshold``.

    The model learns from ``labels`` (``doc_id`` and the label column, 1 for toxic), from at most
    ``rows_per_label`` documents of either label. Null and empty texts score as texts without words.
    Rows with null ids are scored but teach nothing; other columns are ignored.
    """
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    sample = labelled_sample(source, known, rows_per_label).select("id", "text", "label").toArrow().sort_by("id")
    model = fit_toxicity(sample["text"], np.asarray(sample["label"]))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = [shared.value.score(find_words(data, at, NOT_LETTERS)) for _, data, at in string_slices(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *score]))], names=["id", "score"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(scored, f"id {kind}, score double").select(
        F.col("id").alias(id_column), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two of three folds of the labelled ones."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(fold("doc_id", 3) != 1)
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out")
    return score_toxicity(documents, labels).select("doc_id", held_out, "score", "predicted")
