"""Current closes kept up to date from arriving deliveries.

The stored state has one row per ``(ticker, date)`` with the value, batch and
arrival time of the latest delivery of the Close field; a latest missing value
is kept as a tombstone (``close`` NULL) so that re-applying an older delivery
can never bring a deleted close back. A run adds only its own deliveries to a
:class:`~panelkit.sources.store.ChangeTable`, in which the latest delivery per key counts, so the state is
independent of how deliveries are grouped into runs. The table's complete versions record which runs were
applied: a run applied twice changes nothing and a restart resumes after the last complete run. The same
merge serves a Structured Streaming query through ``foreachBatch``, with the
stream's checkpoint tracking progress and the version record making a
replayed micro-batch harmless.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.sources.bars import current_values, delivery_order
from panelkit.sources.store import ChangeTable, FileSystem

STATE_COLUMNS = ["ticker", "date", "close", "last_batch_id", "updated_at"]


def close_deliveries(rows: DataFrame, field: str = "Close") -> DataFrame:
    """A run's latest delivery per ``(ticker, date)`` of one field."""
    cur = current_values(rows, [field])
    return cur.select(
        "ticker",
        F.col("trade_date").alias("date"),
        F.col("value").alias("close"),
        F.col("batch_id").alias("last_batch_id"),
        F.col("received_at").alias("updated_at"),
    )


def present(state: DataFrame) -> DataFrame:
    """Rows of the state with a present close (tombstones removed)."""
    return state.filter(F.col("close").isNotNull()).select(*STATE_COLUMNS)


class CloseUpsert:
    """A stored close table merged run by run, with deletes."""

    def __init__(self, spark: SparkSession, root: str, field: str = "Close"):
        self.spark = spark
        self.table = ChangeTable(spark, root, ["ticker", "date"], delivery_order("updated_at", "last_batch_id"))
        self.field = field

    def apply(self, rows: DataFrame, run_id: str) -> bool:
        """Merge one run; returns False when the run was applied before."""
        if run_id in self.table.applied():
            return False
        self.table.commit(close_deliveries(rows, self.field), run_id)
        return True

    def state(self) -> DataFrame | None:
        return self.table.current()

    def current(self) -> DataFrame:
        state = self.table.current()
        if state is None:
            schema = "ticker string, date date, close double, last_batch_id bigint, updated_at timestamp_ntz"
            return self.spark.createDataFrame([], schema)
        return present(state)


def landed_runs(spark: SparkSession, landing: str) -> list[tuple[str, str]]:
    """Complete run folders under ``landing`` in name order, up to the first gap."""
    fs = FileSystem(spark)
    runs = []
    for name in fs.list_dirs(landing):
        path = f"{landing}/{name}"
        if not fs.exists(f"{path}/_SUCCESS"):
            break
        runs.append((name, path))
    return runs


def apply_landed_runs(
    spark: SparkSession, landing: str, target, schema: T.StructType
) -> int:
    """Apply every complete, not yet applied run in ``landing`` to ``target``.

    ``target`` has ``apply(rows, run_id)``. Returns the number applied.
    """
    applied = 0
    for run_id, path in landed_runs(spark, landing):
        if target.apply(spark.read.schema(schema).parquet(path), run_id):
            applied += 1
    return applied


def stream_runs(
    spark: SparkSession,
    landing: str,
    target,
    checkpoint: str,
    schema: T.StructType,
    files_per_batch: int = 1,
    transform: Callable[[DataFrame], DataFrame] = lambda stream: stream,
    bytes_per_batch: int | None = None,
) -> None:
    """Read ``landing`` as a file stream and apply each micro-batch, as ``transform`` gives it, to ``target``.

    Files are taken oldest first, ``files_per_batch`` at a time or, where it is given, up to ``bytes_per_batch``:
    every micro-batch has a fixed cost, so many small files should share one. The query processes what has arrived and
    stops (``availableNow``). Progress lives in ``checkpoint``; a micro-batch
    replayed after a stop carries the same run id and is skipped. Run ids hold
    the id that Spark gives each new checkpoint, so a stream that starts afresh
    on an existing table applies everything it reads.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if bytes_per_batch is None else ("maxBytesPerTrigger", bytes_per_batch)
    stream = (
        spark.readStream.schema(schema)
        .option(*limit)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        first = spark.read.text(f"{checkpoint}/metadata").first()
        target.apply(batch, f"{json.loads(first.value)['id']} {epoch_id:08d}")

    query = (
        transform(stream).writeStream.foreachBatch(apply_batch)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
