"""Prepare a training corpus: drop toxic, repeated and leaked documents, hide personal data, encode the rest.

Each stage takes the session, the documents that the stage before it kept, and the folder of tables. All
but the last return the columns of ``documents``. Rows that share a ``doc_id`` count as one document: they
stay or go together. Rows without one are never dropped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.benchmark_leaks import benchmark_leaks
from panelkit.llm.bpe import encode_documents
from panelkit.llm.lineage import written
from panelkit.llm.near_duplicates import near_duplicates
from panelkit.llm.private_data import sanitise
from panelkit.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are toxic by a classifier fitted on the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    toxic = score_toxicity(docs, labels).where("predicted = 1").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near-duplicates, and one of its repeated rows."""
    groups = near_duplicates(docs, percent=80).select("doc_id", "kept")
    copies = groups.where("NOT kept").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    # whole texts are shuffled only for ids that repeat
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 AND doc_id IS NOT NULL").select("doc_id")
    single = kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return single.unionByName(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaked = benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def hide_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts and count their characters anew."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    clean = sanitise(docs, carried=others)
    columns = {c: F.col("carried")[c] for c in others} | {
        "doc_id": F.col("doc_id"), "text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")
    }
    return clean.select(*[columns[c].alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text and the text they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(docs, tokenizer, readable=True).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_leaked),
    ("private_data", hide_private_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after another, over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
