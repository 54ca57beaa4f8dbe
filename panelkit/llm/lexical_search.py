"""Find the documents that match each of many items best, by weighted terms.

Item and document are vectors over the items' terms: the item holds the terms' weights, the document their
impacts, and the score is the product. Documents are searched in order of vector length, bucket by bucket. By the
Cauchy-Schwarz inequality no document of a bucket can beat an item's best ones so far when the bucket's
greatest length times the item's is too small; such buckets are skipped. In the others, the products over
the item's heaviest terms and the lengths over the rest bound each document's score, and only
documents whose bound is high enough are scored, exactly, in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.tallies import tally
from panelkit.llm.words import NOT_TERMS, find_words, string_slices

BEST = 10
BUCKET_ROWS = 256
ITEM_BYTES = 1 << 19  # text of the items that are searched together
PARTS = 64
LENGTH_PERCENT = 90  # share of the length penalty that follows a document's own length
_SLACK = 1 - 1e-9  # keeps rounding of bounds from losing a document


@dataclass
class TermCounts:
    """Terms of consecutive texts that the vocabulary holds: text, term, occurrences; and all terms of each text."""

    text: np.ndarray
    term: np.ndarray
    times: np.ndarray
    n_terms: np.ndarray


def term_counts(data: np.ndarray, text_at: np.ndarray, vocabulary: np.ndarray) -> TermCounts:
    words = find_words(data, text_at, NOT_TERMS)
    term = np.minimum(np.searchsorted(vocabulary, words.value), len(vocabulary) - 1)
    known = vocabulary[term] == words.value
    pairs, times = np.unique(words.text_of_word()[known] * len(vocabulary) + term[known], return_counts=True)
    return TermCounts(pairs // len(vocabulary), pairs % len(vocabulary), times, words.counts())


class Items:
    """Items with the weights of their terms, and the best documents found for each."""

    def __init__(self, terms: dict[int, np.ndarray], vocabulary: np.ndarray, held_by: np.ndarray, n_documents: int, best: int):
        self.vocabulary, self.best = vocabulary, best
        weights = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(df) + 1))) for df in held_by]
        self.weight = np.array(weights, np.int64)
        self.ids = list(terms)
        self.terms = [t[np.argsort(-self.weight[t], kind="stable")] for t in terms.values()]
        # length of the item without its heaviest 0, 1, 2, ... terms
        self.rest = [np.sqrt(np.append(np.cumsum(self.weight[t][::-1])[::-1], 0)) for t in self.terms]
        self.length = np.array([r[0] for r in self.rest])
        self.least = np.ones(len(self.ids))  # a document must reach this score
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in self.ids]

    def search(self, ids: np.ndarray, text: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Search documents given as ``ids`` and the impacts of their terms, ordered by text."""
        squares = self.weight[term] * impact.astype(float) ** 2
        length = np.sqrt(np.bincount(text, squares, len(ids)))
        order = np.argsort(-length, kind="stable")
        first = np.searchsorted(text, np.arange(len(ids) + 1))
        row_of = np.zeros(len(self.vocabulary), np.int64)
        for a in range(0, len(order), BUCKET_ROWS):
            bucket = order[a : a + BUCKET_ROWS]
            open_items = np.flatnonzero(self.length * length[bucket[0]] >= self.least * _SLACK)
            if not len(open_items):
                break  # all later buckets are shorter
            sizes = first[bucket + 1] - first[bucket]
            at = np.repeat(first[bucket] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            present = np.unique(term[at])
            row_of[present] = np.arange(1, len(present) + 1)
            impacts = np.zeros((len(present) + 1, len(bucket)))  # row 0 stands for absent terms
            impacts[row_of[term[at]], np.repeat(np.arange(len(bucket)), sizes)] = impact[at]
            for i in open_items:
                self._search_bucket(i, ids[bucket], length[bucket], impacts, row_of)
            row_of[present] = 0

    def _search_bucket(self, i: int, ids: np.ndarray, length: np.ndarray, impacts: np.ndarray, row_of: np.ndarray) -> None:
        terms, rest, least = self.terms[i], self.rest[i], self.least[i] * _SLACK
        heavy = int(np.argmax(rest * length[0] < least)) if rest[-1] * length[0] < least else len(terms)
        rows, weight = impacts[row_of[terms[:heavy]]], self.weight[terms[:heavy]]
        over_heavy = weight @ rows
        left = np.sqrt(np.maximum(length**2 - weight @ (rows * rows), 0)) + length * 1e-7
        near = np.flatnonzero(over_heavy + rest[heavy] * left >= least)
        if not len(near):
            return
        exact = self.weight[terms] @ impacts[np.ix_(row_of[terms], near)].astype(np.int64)
        reached = exact >= self.least[i]
        score = np.append(self.found[i][0], exact[reached])
        found = np.append(self.found[i][1], ids[near[reached]])
        top = np.lexsort((found, -score))[: self.best]
        self.found[i] = score[top], found[top]
        if len(top) == self.best:
            self.least[i] = score[top[-1]]


def _read_items(items: DataFrame) -> tuple[dict[int, np.ndarray], np.ndarray]:
    """Places of each item's distinct terms in the sorted hashes of all their terms."""
    hashes: dict[int, np.ndarray] = {}
    for item, text in items.collect():
        raw = np.frombuffer((text or "").encode(), np.uint8)
        found = find_words(raw, np.array([0, len(raw)]), NOT_TERMS).value
        hashes[item] = np.union1d(hashes.get(item, found), found)
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes.values()]))
    return {item: np.searchsorted(vocabulary, h) for item, h in hashes.items()}, vocabulary


def _best_matches(documents: DataFrame, items: DataFrame, best: int) -> DataFrame | None:
    terms, vocabulary = _read_items(items)
    if not len(vocabulary):
        return None
    size = len(vocabulary)

    def count(batch: pa.RecordBatch, sums: np.ndarray) -> None:
        for _, data, at in string_slices(batch.column(1)):
            found = term_counts(data, at, vocabulary)
            sums[:size] += np.bincount(found.term, minlength=size)
            sums[size] += np.count_nonzero(found.n_terms)
            sums[size + 1] += found.n_terms.sum()

    *held_by, n_documents, n_terms = tally(documents, count, size + 2).tolist()

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = Items(terms, vocabulary, np.array(held_by), n_documents, best)
        for batch in batches:
            parts = []
            for row, data, at in string_slices(batch.column(1)):
                found = term_counts(data, at, vocabulary)
                penalty = 100 - LENGTH_PERCENT + LENGTH_PERCENT * found.n_terms * n_documents // max(n_terms, 1)
                impact = 1_000_000_000 * found.times // (1000 * found.times + 8 * penalty[found.text])
                parts.append((found.text + row, found.term, impact))
            if parts:
                state.search(np.asarray(batch.column(0)), *map(np.concatenate, zip(*parts)))
        for item, (score, ids) in zip(state.ids, state.found):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(score)], names=["item_id", "doc_id", "score"])

    return documents.mapInArrow(searched, "item_id long, doc_id long, score long")


def best_matches(
    documents: DataFrame, items: DataFrame, best: int = BEST, id_column: str = "doc_id", item_column: str = "item_id", text_column: str = "text"
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``best`` highest-scoring documents of each item, equal scores by lowest id.

    Only scores above 0 count, so an item without terms, such as one with a null text, has no rows. Rows of ``items``
    that share an id are one item with the terms of all. Each row of ``documents`` is a document of its own.
    Rows without an id are left out on both sides; ids are whole numbers and other columns are ignored. Items
    are read in blocks of bounded size, each searched over all documents.
    """
    source = documents.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    wanted = items.where(F.col(item_column).isNotNull()).select(F.col(item_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    n_bytes = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = n_bytes // ITEM_BYTES + 1
    found = source.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(n_blocks):
        part = _best_matches(source, wanted.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block), best)
        found = found if part is None else found.unionByName(part)
    # tasks hand in their own best documents, which meet in parts first
    found = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)))
    for keys in (["item_id", "part"], ["item_id"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
        found = found.withColumn("rank", rank).where(F.col("rank") <= best)
    return found.select(F.col("item_id").alias(item_column), "rank", F.col("doc_id").alias(id_column), "score")


def documents_for_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_matches(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
