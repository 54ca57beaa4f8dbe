"""Near-duplicate documents by MinHash with tensored banding, confirmed on whole shingle sets.

A text's set holds its distinct runs of five words. Two texts are linked when their sets' Jaccard
similarity reaches the threshold. The steps:

1. One pass computes, for each text, ``COLLECTIONS`` small collections of ``DEPTH`` minhashes. The
   keys of the hash tables are all *pairs* of collections, so 48 minhashes serve 120 tables of six
   minhashes each. At a similarity of 0.85 two texts share no table with a probability of 6e-6.
2. Texts with equal sets are one class, represented by its smallest id, so large groups of copies
   never meet in a table.
3. Classes that share a table form neighbourhoods. Members of a neighbourhood are compared exactly,
   in blocks: only sizes that can reach the threshold meet, and a large neighbourhood is dealt to
   many tasks. A block returns a spanning forest of its links, never all pairs.
4. Connected components of the confirmed links give each text's group.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.llm.grouping import runs
from panelkit.llm.lineage import stored
from panelkit.llm.words import SHINGLE_WORDS, find_words, mix, shingles, string_slices

COLLECTIONS = 16
DEPTH = 3
BLOCK_TEXTS = 1024

_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(0, 1 << 63, (COLLECTIONS, DEPTH), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes."""
    for _, data, at in string_slices(column):
        words = find_words(data, at)
        value, word = shingles(words, size)
        cuts = np.searchsorted(word, words.first)
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield np.unique(value[a:b])


def _collections(sets: list[np.ndarray]) -> np.ndarray:
    """One row per non-empty set: the combined minhashes of each collection."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.zeros((len(sets), COLLECTIONS), np.uint64)
    for c in range(COLLECTIONS):
        for factor in _FACTORS[c]:
            out[:, c] = mix(out[:, c] + np.minimum.reduceat(joined * factor, starts))
    return out


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, digest of the set and minhash collections of each text."""
    for batch in batches:
        sizes, digests, codes, waiting = [], [], [], []

        def flush() -> None:
            if waiting:
                codes.extend(_collections(waiting).view(np.int64))
                waiting.clear()

        pending = 0
        for s in shingle_sets(batch.column(1)):
            sizes.append(len(s))
            digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
            if len(s):
                waiting.append(s)
                pending += len(s)
            if pending > 1 << 17:
                flush()
                pending = 0
        flush()
        n = np.array(sizes, np.int64)
        offsets = np.concatenate([[0], np.cumsum(n > 0)]) * COLLECTIONS
        flat = np.concatenate(codes) if codes else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n), pa.array(digests, pa.binary()),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))],
            names=["id", "n", "digest", "codes"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle set of each text as bytes, beside its place in a neighbourhood."""
    for batch in batches:
        packed = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())
        yield batch.drop_columns(["text"]).append_column("shingles", packed)


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs of sets."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    value, inverse, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    number = np.cumsum(common) - 1
    kept = common[inverse]
    column, row = number[inverse[kept]], owner[kept]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for base in range(0, int(common.sum()), width):
        a, b = np.searchsorted(column, [base, base + width])
        part = np.zeros((len(sets), width), np.float32)
        part[row[a:b], column[a:b] - base] = 1
        out += part @ part.T
    return out.astype(np.int64)


def _forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Node and root for each node that is reachable from an earlier one."""
    left = np.ones(len(linked), bool)
    for root in range(len(linked)):
        if not left[root]:
            continue
        left[root] = False
        front = np.array([root])
        while len(front):
            front = np.flatnonzero(linked[front].any(axis=0) & left)
            left[front] = False
            yield from ((int(x), root) for x in front)


def _confirm(percent: int):
    """Links between the texts of each block whose whole sets are similar enough."""

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["hood", "level", "low", "high"]):
            if group.num_rows < 2:
                continue
            ids = group["id"].to_pylist()
            sets = [np.frombuffer(x.as_py(), np.uint64) for x in group["shingles"]]
            size = np.array([len(s) for s in sets])
            both = _shared(sets)
            linked = 100 * both >= percent * (size[:, None] + size[None, :] - both)
            pairs = [(ids[a], ids[b]) for a, b in _forest(linked)]
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*pairs)], names=["a", "b"])

    return confirmed


def _neighbourhoods(classes: DataFrame) -> DataFrame:
    """``(id, component)`` of the classes that share a table with another one."""
    halves = classes.select("id", F.posexplode("codes").alias("c", "code"))
    met = halves.groupBy("c", "code").agg(F.count("*").alias("k")).where("k > 1")
    known = halves.join(met, ["c", "code"]).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("c", "code"))).alias("h"))
    pairs = F.flatten(F.transform("h", lambda x: F.transform(
        F.filter("h", lambda y: y["c"] > x["c"]), lambda y: F.xxhash64(x["c"], x["code"], y["c"], y["code"]))))
    tables = stored(known.where(F.size("h") > 1).select("id", F.explode(pairs).alias("key")))
    leaders = tables.groupBy("key").agg(F.min("id").alias("b"), F.count("*").alias("k")).where("k > 1")
    return connected_components(tables.join(leaders, "key").select(F.col("id").alias("a"), "b"))


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 85
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``documents``.

    ``component_id`` is the smallest id reachable over links of at least ``percent`` / 100 Jaccard
    similarity, and ``kept`` marks the row that carries it. A text that is null, empty or without
    words has no shingles and no links. Rows that repeat an id share its group. A row with a null id
    has a null component and is kept. Other columns are ignored; an empty table gives an empty one.
    """
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    profiles = stored(source.mapInArrow(_profiles, "id long, n long, digest binary, codes array<long>"))
    usable = profiles.where("n > 0 AND id IS NOT NULL")
    first = usable.groupBy("digest").agg(F.min("id").alias("first"), F.first("n").alias("n"), F.first("codes").alias("codes"))
    first = stored(first)
    hoods = stored(_neighbourhoods(first.select(F.col("first").alias("id"), "codes")).select("id", F.col("component").alias("hood")))

    level = F.floor(F.log(F.col("n").cast("double")) / math.log(100 / percent) + 1e-9).cast("int")
    crowds = hoods.groupBy("hood").agg(F.count("*").alias("members")).where(F.col("members") > BLOCK_TEXTS)
    placed = (
        hoods.join(first.select(F.col("first").alias("id"), "n"), "id").join(crowds, "hood", "left")
        .withColumn("parts", F.ceil(F.coalesce("members", F.lit(1)) / BLOCK_TEXTS).cast("int"))
        .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
        .select("id", "hood", "parts", "part", level.alias("own"))
    )
    sets = source.join(placed, "id").mapInArrow(
        _sets, "id long, hood long, parts int, part int, own int, shingles binary"
    )
    blocks = (
        sets.withColumn("level", F.explode(F.array(F.col("own") - 1, "own")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("hood", "level", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "id", "shingles")
        .repartition("hood", "level", "low", "high").sortWithinPartitions("hood", "level", "low", "high")
    )
    links = stored(blocks.mapInArrow(_confirm(percent), "a long, b long"))
    copies = usable.join(first.select("digest", "first"), "digest").where("id > first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links.unionByName(copies))
    component = F.coalesce("component", "id")
    return profiles.join(groups, "id", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document: at least 0.85 similar on five-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
