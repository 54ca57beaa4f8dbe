"""Bounded, repeatable samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 64


def fold(id_column: str, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, rows_per_label: int) -> DataFrame:
    """Whole texts of at most ``rows_per_label`` documents of each label, the ones with the lowest id hashes.

    ``documents`` has ``id`` and ``text``, ``labels`` has ``id`` and ``label``; null ids and labels are
    left out. Each label is first thinned in ``PARTS`` parts, so a common one never meets in one task.
    The chosen ids are few by construction and are broadcast.
    """
    chosen = labels.where("id IS NOT NULL AND label IS NOT NULL").dropDuplicates(["id"])
    chosen = chosen.withColumn("order", F.xxhash64("id")).withColumn("part", F.pmod("order", F.lit(PARTS)))
    for keys in (["label", "part"], ["label"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy("order", "id"))
        chosen = chosen.withColumn("rank", rank).where(F.col("rank") <= rows_per_label)
    return documents.join(F.broadcast(chosen.select("id", "label")), "id").where("text IS NOT NULL")
