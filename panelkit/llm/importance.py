"""Draw the documents that resemble a target collection most, in proportion to their importance.

Runs of one to three words are hashed into a fixed number of buckets. A bucket's gain is the logarithm of how much more
frequent it is in the target than in the documents, and a document's weight is the sum of its gains, looked
up in one array. Noise from the document's id turns the highest scores into a draw without
replacement. Exact ranks come from parallel sorting by regular sampling: every task sorts its own rows, regular
samples of these runs split the scores into ranges, the ranges in question are exchanged and sorted, and the
numbers of rows in the ranges before give each its first rank.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.lineage import written
from panelkit.llm.tallies import tally
from panelkit.llm.words import NOT_TERMS, find_words, string_slices

BUCKETS = 10_000
LONGEST_RUN = 3
SAMPLES = 100_000
_ROW_BITS = (1 << 33) - 1  # part of a generated row id that counts the rows of a task

_NEAR = 64


def _byte_steps() -> np.ndarray:
    """CRC-32 register after one zero byte, for each value of its lowest byte."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = (steps >> np.uint32(1)) ^ np.where(steps & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return steps


_STEP = _byte_steps()


def _through(zeros: np.ndarray, register: np.ndarray) -> np.ndarray:
    """Registers after a stretch of zero bytes; ``zeros[k, v]`` is its effect on value v in byte k."""
    return zeros[..., 0, register & 255] ^ zeros[..., 1, register >> 8 & 255] ^ zeros[..., 2, register >> 16 & 255] ^ zeros[..., 3, register >> 24]


def _zero_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """Effects of 0 to 63 zero bytes, and of 64, 128, 256, ... zero bytes."""
    near = np.empty((_NEAR, 4, 256), np.uint32)
    near[0] = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32) * 8)[:, None]
    for n in range(1, _NEAR):
        near[n] = (near[n - 1] >> np.uint32(8)) ^ _STEP[near[n - 1] & 255]
    far = [(near[-1] >> np.uint32(8)) ^ _STEP[near[-1] & 255]]
    while len(far) < 25:
        far.append(_through(far[-1], far[-1]))
    return near, far


_ZEROS, _FAR_ZEROS = _zero_tables()


def _after(register: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Each register after its own number of zero bytes."""
    low = n_bytes & (_NEAR - 1)
    out = _ZEROS[low, 0, register & 255] ^ _ZEROS[low, 1, register >> 8 & 255] ^ _ZEROS[low, 2, register >> 16 & 255] ^ _ZEROS[low, 3, register >> 24]
    if len(n_bytes) and n_bytes.max() >= _NEAR:
        for bit, zeros in enumerate(_FAR_ZEROS, 6):
            far = np.flatnonzero(n_bytes >> bit & 1)
            out[far] = _through(zeros, out[far])
    return out


def _word_registers(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Register after each word when it begins at zero."""
    register = np.zeros(len(start), np.uint32)
    left = np.flatnonzero(size < _NEAR)
    for i in range(_NEAR):
        left = left[size[left] > i]
        if not len(left):
            break
        r = register[left]
        register[left] = (r >> np.uint32(8)) ^ _STEP[(r ^ data[start[left] + i]) & 255]
    for w in np.flatnonzero(size >= _NEAR):
        register[w] = zlib.crc32(data[start[w] : start[w] + size[w]], 0xFFFFFFFF) ^ 0xFFFFFFFF
    return register


def run_buckets(data: np.ndarray, text_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each text, and the bucket of every run of one, two and three words by its first word.

    A run's bucket is the CRC-32 of its lower-case words joined by a space, modulo ``BUCKETS``; runs that
    would leave their text have the bucket ``BUCKETS``.
    """
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    data = lower[data]
    words = find_words(data, text_at, NOT_TERMS)
    n, size = len(words.start), words.end - words.start
    alone = _word_registers(data, words.start, size)
    spaced = _after(np.full(n, _STEP[32], np.uint32), size) ^ alone  # a space and the word
    run = _after(np.full(n, 0xFFFFFFFF, np.uint32), size) ^ alone
    left = np.repeat(words.first[1:], words.counts()) - np.arange(n)
    buckets = np.full((LONGEST_RUN, n), BUCKETS, np.int64)
    for more in range(LONGEST_RUN):
        if more:
            run = _after(run[:-1], size[more:] + 1) ^ spaced[more:]
        inside = left[: len(run)] > more
        buckets[more, : len(run)][inside] = ((run ^ np.uint32(0xFFFFFFFF)) % BUCKETS)[inside]
        if not len(run):
            break
    return words.first, buckets


def bucket_counts(texts: DataFrame, text_column: str = "text") -> np.ndarray:
    """Number of runs in each bucket over all rows of ``texts``."""

    def count(batch: pa.RecordBatch, sums: np.ndarray) -> None:
        for _, data, at in string_slices(batch.column(0)):
            sums += np.bincount(run_buckets(data, at)[1].ravel(), minlength=BUCKETS + 1)[:BUCKETS]

    return tally(texts.select(text_column), count, BUCKETS)


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's frequency in the target to that in the source, one added to each count."""
    all_source, all_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = [(t + 1) * all_source / ((s + 1) * all_target) for s, t in zip(source.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def noise(row_id: int, seed: int) -> int:
    """Thousandths of a Gumbel variate fixed by the seed and the id."""
    h = int(hashlib.sha256(f"{seed}:{row_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def _scores(documents: DataFrame, gains: np.ndarray, min_words: int, seed: int) -> DataFrame:
    """``(id, n_features, weight, score, draws)``; ``draws`` tells the rows that take part in the draw."""
    gains = np.append(gains, 0)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, weight = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for row, data, at in string_slices(batch.column(1)):
                first, buckets = run_buckets(data, at)
                sums = np.append(0, np.cumsum(gains[buckets].sum(axis=0)))
                n_words[row : row + len(at) - 1] = np.diff(first)
                weight[row : row + len(at) - 1] = np.diff(sums[first])
            ids = batch.column(0).to_pylist()
            score = [None if i is None else int(w) + noise(i, seed) for i, w in zip(ids, weight)]
            n_features = sum(np.maximum(n_words - more, 0) for more in range(LONGEST_RUN))
            draws = (n_words >= min_words) & np.array([i is not None for i in ids], bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_features), pa.array(weight), pa.array(score, pa.int64()), pa.array(draws)],
                names=["id", "n_features", "weight", "score", "draws"],
            )

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(scored, f"id {kind}, n_features long, weight long, score long, draws boolean")


def _highest(scored: DataFrame, percent: int) -> DataFrame:
    """Add ``rank`` to the given percentage of the rows that draw, highest score first, then lowest id."""
    order = [F.desc("score"), F.asc("id")]
    sorted_runs = scored.sortWithinPartitions(F.desc("draws"), *order).withColumn("place", F.monotonically_increasing_id())
    runs = written(sorted_runs)
    drawing = runs.where("draws")
    wanted = drawing.count() * percent // 100
    if not wanted:
        return runs.withColumn("rank", F.lit(None).cast("long"))
    step = max(1, wanted * 100 // percent // SAMPLES)
    sample = drawing.where(F.col("place").bitwiseAND(F.lit(_ROW_BITS)) % step == step // 2).select("score").toPandas()["score"]
    ranges = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 100 // percent
    falling = np.sort(-sample.to_numpy(np.int64))
    splitters = np.unique(falling[np.linspace(0, len(falling) - 1, ranges + 1).astype(int)[1:-1]]) if len(falling) else falling

    range_of = F.pandas_udf(lambda score: pd.Series(np.searchsorted(splitters, -score.to_numpy(np.int64), "right")), "long")
    held = drawing.groupBy(range_of("score").alias("range")).count().toPandas().sort_values("range")
    starts = held["count"].cumsum() - held["count"]
    needed = held["range"][starts < wanted]
    lowest = -int(splitters[needed.max()]) if needed.max() < len(splitters) else None  # scores above it are exchanged
    exchanged = F.col("draws") & (F.lit(True) if lowest is None else F.col("score") > lowest)
    first = scored.sparkSession.createDataFrame(list(zip(needed.tolist(), starts[needed.index].tolist())), "range long, start long")
    within = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    top = runs.where(exchanged).withColumn("range", range_of("score")).withColumn("within", within).join(first, "range")
    rank = F.col("start") + F.col("within")
    top = top.select(*runs.columns, F.when(rank <= wanted, rank).alias("rank"))
    return top.unionByName(runs.where(~exchanged).withColumn("rank", F.lit(None).cast("long")))


def importance_sample(
    documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)``, one row for each row of ``documents``.

    ``rank`` counts from 1 and is null for documents that are not drawn. Of the documents with ``min_words``
    words or more, the given percentage, rounded down, is drawn. ``target`` needs a column with the name of the text column.
    A null text has no words and a weight of 0. Rows without an id have no score and are never drawn. Rows that
    share an id get the same noise, and each takes a rank of its own. Other columns are ignored.
    """
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    gains = bucket_gains(bucket_counts(source), bucket_counts(target, text_column))
    ranked = _highest(_scores(source, gains, min_words, seed), percent)
    return ranked.select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a twentieth of the documents by their likeness to the texts of the benchmark."""
    return importance_sample(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
