"""Benchmark items that occur in documents, exactly or nearly, found by SimHash of item-sized windows.

1. The benchmark is summed up in a bit table of fixed size: which five-word runs occur in items of
   which length. A window can only be similar enough to an item if nearly all its runs are in the
   table, so one pass over the texts leaves the windows around possible leaks. The table has the same
   size for any benchmark and never misses a run. A text shorter than an item is one window as it is.
2. Each window and each item has a SimHash of 128 bits, kept as eight blocks of 16. Fingerprints that
   differ in 31 bits or fewer have a block that differs in three or fewer, so a join of the windows'
   blocks with all such neighbours of the items' blocks finds every pair within that radius. Pairs
   that meet in this way at up to 40 bits are kept too: at a similarity of 0.8 about 19 bits
   differ, and fewer than one pair in 100,000 escapes.
3. Pairs are confirmed by the exact similarity of their five-word runs, each weighted by how often it
   occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.words import SHINGLE_WORDS, Words, find_words, mix, shingles, string_slices

TABLE_BITS = 24

_SECOND = np.uint64(0xA0761D6478BD642F)
_WINDOW = "id long, start int, words int, size int, runs binary, low long, high long"
_BLOCKS, _BLOCK_BITS, _BLOCK_RADIUS, _FARTHEST = 8, 16, 3, 40
#: What a block is combined with to give every block within the radius, itself first.
_NEIGHBOURS = np.array([sum(1 << b for b in bits) for n in range(_BLOCK_RADIUS + 1) for bits in combinations(range(_BLOCK_BITS), n)])


def _slots(run: np.ndarray, words: int) -> np.ndarray:
    """Places in the bit table of runs from an item or window of so many words."""
    return (mix(run + np.uint64(words * int(_SECOND) % (1 << 64))) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _any_slots(run: np.ndarray) -> np.ndarray:
    return (run >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def simhashes(run: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` runs from each place in ``at``, as two 64-bit halves; repeated runs count each time."""
    halves = np.zeros((len(at), 2), np.int64)
    step = max((1 << 15) // size, 1)
    for i in range(0, len(at), step):
        own = run[at[i : i + step, None] + np.arange(size)]
        bits = np.unpackbits(np.stack([own, mix(own + _SECOND)], -1).view(np.uint8), axis=-1)
        halves[i : i + step] = np.packbits(2 * bits.sum(1, dtype=np.int32) >= size, axis=-1, bitorder="little").view(np.int64)
    return halves


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, Words, np.ndarray, np.ndarray]]:
    """First row, words, and run hashes with their places for each slice of texts."""
    for row, data, at in string_slices(batch.column(1)):
        words = find_words(data, at)
        yield row, words, *shingles(words)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 7
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["id", "start", "words", "size", "runs", "low", "high"])


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each benchmark item as the one window that it is."""
    for batch in batches:
        for row, words, run, at in _texts(batch):
            rows = []
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                if b > a:
                    own, size = run[np.searchsorted(at, a) : np.searchsorted(at, b)], int(b - a)
                    rows.append((batch.column(0)[row + i].as_py(), 0, size, size, own.tobytes(), *simhashes(own, np.zeros(1, int), len(own))[0]))
            yield _rows(rows)


def _near_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every block within the block radius of each item's own, in batches of a bounded size."""
    for batch in batches:
        for i in range(0, batch.num_rows, 64):
            part = batch.slice(i, 64)
            halves = np.stack([np.asarray(part.column(c)) for c in ("low", "high")], 1)
            near = (halves.view(np.uint16).astype(np.int64)[:, :, None] ^ _NEIGHBOURS).reshape(-1)
            each = np.repeat(np.arange(part.num_rows), _BLOCKS * len(_NEIGHBOURS))
            block = np.tile(np.repeat(np.arange(_BLOCKS, dtype=np.int32), len(_NEIGHBOURS)), part.num_rows)
            columns = [part.column(c).take(pa.array(each)) for c in ("id", "size", "low", "high")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(block), pa.array(near)], names=["item_id", "size", "item_low", "item_high", "block", "value"])


def _table_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bits that items set, as 64-bit parts of the two tables."""
    for batch in batches:
        slots = [np.zeros(0, np.int64)]
        for packed, words in zip(batch.column("runs"), np.asarray(batch.column("words"))):
            run = np.frombuffer(packed.as_py(), np.uint64)
            slots += [_any_slots(run), _slots(run, int(words)) + (1 << TABLE_BITS)]
        at = np.unique(np.concatenate(slots))
        yield pa.RecordBatch.from_arrays(
            [pa.array(at >> 6), pa.array((np.uint64(1) << (at & 63).astype(np.uint64)).view(np.int64))], names=["part", "bits"]
        )


def _windows(table, sizes: list[int], similarity: float):
    """Windows of the texts that could be similar enough to an item of their length."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(table.value.view(np.uint8), bitorder="little").view(bool)
        share = similarity / (1 + similarity)  # two sets this similar have so much of their summed sizes in common
        for batch in batches:
            rows = []
            for row, words, run, at in _texts(batch):
                hit = np.flatnonzero(known[_any_slots(run)])
                text = np.searchsorted(words.first, at[hit], "right") - 1
                for i in np.unique(text):
                    a, b = words.first[i], words.first[i + 1]
                    lo, hi = np.searchsorted(at, [a, b])
                    own = hit[np.searchsorted(text, i) : np.searchsorted(text, i, "right")]
                    for size in sizes:
                        length = min(size, int(b - a))
                        n = max(length - SHINGLE_WORDS + 1, 1)
                        least = share * (n + max(size - SHINGLE_WORDS + 1, 1)) - 1e-9
                        if least > min(n, len(own)) or (min(size, length) < SHINGLE_WORDS and size != b - a):
                            continue
                        fits = np.zeros(hi - lo + 1, np.int64)
                        fits[own - lo + 1] = known[_slots(run[own], size) + (1 << TABLE_BITS)]
                        total = np.cumsum(fits)
                        starts = np.flatnonzero(total[n:] - total[:-n] >= least)
                        for s, halves in zip(starts, simhashes(run, lo + starts, n)):
                            rows.append((batch.column(0)[row + int(i)].as_py(), int(s), length, size, run[lo + s : lo + s + n].tobytes(), *halves))
                if len(rows) > 5000:
                    yield _rows(rows)
                    rows = []
            yield _rows(rows)

    return found


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of the smaller over sum of the larger counts of each value."""
    _, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    n = int(place.max()) + 1 if len(place) else 0
    x, y = np.bincount(place[: len(a)], minlength=n), np.bincount(place[len(a) :], minlength=n)
    return float(np.minimum(x, y).sum() / max(np.maximum(x, y).sum(), 1))


def _confirm(similarity: float):
    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.array([
                weighted_similarity(*(np.frombuffer(x.as_py(), np.uint64) for x in pair))
                for pair in zip(batch.column("runs"), batch.column("item_runs"))
            ])
            kept = batch.drop_columns(["runs", "item_runs"]).append_column("similarity", pa.array(score, pa.float64()))
            yield kept.filter(pa.array(score >= similarity, pa.bool_()))

    return confirmed


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _first_meeting() -> Column:
    """Whether no block before ``block`` is within the block radius, so that a pair is taken once."""

    def apart(i: int) -> Column:
        half, place = ("low", i) if i < _BLOCKS // 2 else ("high", i - _BLOCKS // 2)
        own = F.shiftrightunsigned(F.col(half).bitwiseXOR(F.col(f"item_{half}")), place * _BLOCK_BITS)
        return (F.col("block") <= i) | (F.bit_count(own.bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1))) > _BLOCK_RADIUS)

    return reduce(and_, map(apart, range(_BLOCKS - 1)))


def benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", similarity: float = 0.8,
) -> DataFrame:
    """``(doc_id, item_id, start_word, n_words, similarity)`` for each item that a document holds.

    The row tells the most similar window, the earliest of equals. Windows are as long as the item, or the
    whole text if that is shorter. Items of fewer than five words
    match only a document made of just these words. Null or wordless texts on either side, rows with
    a null id and other columns are ignored; repeated rows give one row; empty tables give an empty one.
    Fingerprints find pairs from a similarity of 0.8 on, so a lower one is an error.
    """
    if similarity < 0.8:
        raise ValueError("similarity must be 0.8 or more")
    spark = documents.sparkSession
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    items = benchmark.select(F.col(item_column).cast("long").alias("id"), F.col(item_text_column).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    items = items.distinct().mapInArrow(_items, _WINDOW)
    bits = items.mapInArrow(_table_bits, "part long, bits long").groupBy("part").agg(F.bit_or("bits").alias("bits")).toPandas()
    table = np.zeros(2 << (TABLE_BITS - 6), np.int64)
    table[bits["part"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    sizes = sorted(r.words for r in items.select("words").distinct().toLocalIterator())
    windows = source.mapInArrow(_windows(spark.sparkContext.broadcast(table), sizes, similarity), _WINDOW)

    near = items.select("id", "size", "low", "high").mapInArrow(
        _near_blocks, "item_id long, size int, item_low long, item_high long, block int, value long"
    )
    blocks = [
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(half, place * _BLOCK_BITS).bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1)).alias("value"))
        for i, (half, place) in enumerate((h, p) for h in ("low", "high") for p in range(_BLOCKS // 2))
    ]
    # thousands of neighbours for each item: sorted and merged, as a broadcast would gather them all in the driver first
    met = windows.select("*", F.inline(F.array(*blocks))).join(near.hint("merge"), ["size", "block", "value"])
    met = met.where((_distance("low", "item_low") + _distance("high", "item_high") <= _FARTHEST) & _first_meeting())
    texts = items.select(F.col("id").alias("item_id"), "size", F.col("low").alias("item_low"), F.col("high").alias("item_high"), F.col("runs").alias("item_runs"))
    pairs = met.join(texts, ["item_id", "size", "item_low", "item_high"]).select("id", "item_id", "start", "words", "runs", "item_runs")
    checked = pairs.mapInArrow(_confirm(similarity), "id long, item_id long, start int, words int, similarity double")
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"), "words")).alias("best")
    return checked.groupBy("id", "item_id").agg(best).select(
        F.col("id").alias("doc_id"), "item_id", (-F.col("best.back")).alias("start_word"), F.col("best.words").alias("n_words"), "best.similarity"
    )


def benchmark_leaks_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that documents hold, at a similarity of 0.8 or more."""
    return benchmark_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
