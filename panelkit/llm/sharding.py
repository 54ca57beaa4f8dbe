"""Place documents on shards by weighted hash draws down a tree of regions, racks and shards.

At each level a row goes to the child with the lowest draw, ``-ln(u) / weight`` with ``u`` hashed from the
row's key and the child's place in the tree, so children receive rows in proportion to their weights. A
draw depends on its child alone, so a changed weight moves rows only at the nodes above it: into subtrees
that became heavier, or out of lighter ones. Within a subtree whose weights stayed, no row changes place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.lineage import written
from panelkit.llm.words import mix

SHARDS = 16
SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2

#: A node's children by name: further nodes, or the weights of shards by their numbers.
Tree = dict


def even_tree(shards: int) -> Tree:
    """Equal shards 0, 1, ... in racks of four and regions of two racks."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        tree.setdefault(f"region {rack // RACKS_PER_REGION}", {}).setdefault(f"rack {rack}", {})[shard] = 1.0
    return tree


def weight_of(node: Tree | float) -> float:
    """Weight of a shard, or of all shards below a node."""
    return sum(map(weight_of, node.values())) if isinstance(node, dict) else float(node)


def shards_of(node: Tree) -> list[int]:
    """Numbers of all shards below a node."""
    return [s for name, child in node.items() for s in (shards_of(child) if isinstance(child, dict) else [name])]


def with_another_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one shard more, in a region of its own, so that rows move to it and nowhere else."""
    new = max(shards_of(tree), default=-1) + 1
    return tree | {f"region of shard {new}": {f"rack of shard {new}": {new: weight}}}


def place(keys: np.ndarray, tree: Tree, path: str = "") -> np.ndarray:
    """Shard number of each 64-bit key. Children without weight get no rows."""
    children = [(f"{path}/{name}", name, child, weight_of(child)) for name, child in tree.items() if weight_of(child) > 0]
    if not children:
        raise ValueError("a tree needs a shard with a weight above 0")
    draws = np.empty((len(children), len(keys)))
    for row, (where, _, _, weight) in zip(draws, children):
        seed = np.uint64(int.from_bytes(hashlib.sha256(where.encode()).digest()[:8], "little"))
        row[:] = -np.log(((mix(keys ^ seed) >> np.uint64(11)) + 0.5) / 2**53) / weight
    chosen = draws.argmin(axis=0)
    shards = np.empty(len(keys), np.int32)
    for i, (where, name, child, _) in enumerate(children):
        here = chosen == i
        shards[here] = place(keys[here], child, where) if isinstance(child, dict) else name
    return shards


def _key(id_column: str, text_column: str) -> Column:
    """Hash of the id; rows without one are told apart by their texts."""
    return F.xxhash64(F.coalesce(F.col(id_column).cast("string"), F.concat(F.lit("text "), F.col(text_column)), F.lit("")))


def assign_shards(
    documents: DataFrame, tree: Tree, grown: Tree | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot, grown_shard)``, one row for each row of ``documents``.

    ``size`` is the text's UTF-8 bytes plus 1, ``slot`` numbers a shard's rows from 0 without gaps, and
    ``grown_shard`` is the shard in the tree ``grown``, null without one. A null text counts as empty. Rows
    that share an id share a shard, each with its own slot; rows without an id are placed by their text.
    Other columns are ignored. Tasks number their own rows, and only counts of rows by task and shard are
    added up, so no shard's rows ever meet in one task.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), _key(id_column, text_column).alias("key"),
    )
    n_shards = max(shards_of(tree)) + 1

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, filled = TaskContext.get().partitionId(), np.zeros(n_shards, np.int64)
        for batch in batches:
            keys = np.asarray(batch.column(3)).view(np.uint64)
            shard = place(keys, tree)
            order = np.argsort(shard, kind="stable")
            counts = np.bincount(shard, minlength=n_shards)
            slot = np.empty(len(keys), np.int64)
            slot[order] = np.arange(len(keys)) - np.repeat(np.cumsum(counts) - counts - filled, counts)
            filled += counts
            later = pa.nulls(len(keys), pa.int32()) if grown is None else pa.array(place(keys, grown))
            columns = [*batch.columns[:3], pa.array(shard), pa.array(slot), later, pa.array(np.full(len(keys), part, np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "size", "text_crc32", "shard", "slot", "grown_shard", "part"])

    kind = rows.schema["id"].dataType.simpleString()
    table = written(rows.mapInArrow(placed, f"id {kind}, size long, text_crc32 long, shard int, slot long, grown_shard int, part int"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = table.groupBy("shard", "part").agg(F.count("*").alias("n"))
    starts = counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    return table.join(starts, ["shard", "part"]).select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("slot") + F.col("start")).alias("slot"), "grown_shard"
    )


def write_shards(
    documents: DataFrame, tree: Tree, folder: str, files_per_shard: int = 1, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Write whole rows as Parquet under ``folder``, which must be new, with one folder ``shard=N`` for each shard."""

    rows = documents.withColumn("shard", F.pandas_udf(lambda keys: pd.Series(place(keys.to_numpy().view(np.uint64), tree)), "int")(_key(id_column, text_column)))
    file = F.pmod(_key(id_column, text_column), F.lit(files_per_shard))
    rows.repartition(F.col("shard"), file).write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shards of all documents by their ids, and the shards they would have if there were one more."""
    tree = even_tree(SHARDS)
    placed = assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), tree, with_another_shard(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
