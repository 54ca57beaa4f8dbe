"""Resolved bar cells that follow a growing feed.

Every run of the ingest records the files it has read and the range of their batches. The next
one resolves only files that have come since, and adds their cells to the stored table, where the latest
delivery of a cell counts and the numbers of deliveries add up. Old files are consulted only when a
batch may have come in two parts, as an exact repeat must not count twice. A feed
whose known files changed or disappeared is resolved anew.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.sources.bars import CELL, classify_cells, delivery_order, read_bars
from panelkit.sources.store import ChangeTable, Store, new_attempt_id

#: Deliveries that one task resolves when a feed is too large for Spark's own number of tasks.
TASK_ROWS = 1_000_000

RECORD = "path string, size bigint, changed bigint, low bigint, high bigint, earliest date"


class CellFeed:
    """Cells of the bars table at ``source``: the current delivery, ``n_deliveries``, ``reason`` and ``usable``.

    The table is partitioned by ``usable`` (no quarantine reason), so until a second run adds to it the clean
    bars and the quarantine are its two partitions. Files are sorted by field, so a reader of one
    field skips the others by their row-group statistics.
    """

    def __init__(self, store: Store, source: str):
        self.store, self.spark, self.source = store, store.spark, source
        self.root = store.folder("bar_cells", {"bars": source})

    def _table(self, generation: str) -> ChangeTable:
        return ChangeTable(
            self.spark, f"{self.root}/{generation}/cells", CELL, delivery_order(), sums=["n_deliveries"], partition_by=["usable"]
        )

    def _record(self, generation: str, run: str) -> str:
        return f"{self.root}/{generation}/files/{run}"

    def current(self) -> DataFrame:
        """The cells of all files, after reading the new ones."""
        files = [f for f in self.store.fs.files(self.source) if not f[0].rsplit("/", 1)[-1].startswith(("_", "."))]
        run = hashlib.sha1(json.dumps(files).encode()).hexdigest()[:16]
        generations = self.store.fs.list_dirs(self.root)[::-1]
        for generation in generations:
            table = self._table(generation)
            if run in table.applied():
                return table.current()
        for generation in generations:
            table = self._table(generation)
            records = [path for path in (self._record(generation, r) for r in table.applied()) if self.store.fs.exists(path)]
            known = self.spark.read.schema(RECORD).parquet(*records).collect() if records else []
            if known and {tuple(k)[:3] for k in known} <= set(files):
                break
        else:
            generation, known = new_attempt_id(), []
            table = self._table(generation)
        seen = {k.path for k in known}
        self._read(table, generation, run, [f for f in files if f[0] not in seen], known)
        return table.current()

    def runs(self) -> list[tuple[str, dt.date | None]]:
        """Every run of the ingest that counts today, in order, with the earliest trading day that it brought."""
        self.current()
        generation = self.store.fs.list_dirs(self.root)[-1]
        records = {r: self._record(generation, r) for _, r, _ in self._table(generation).versions()}
        return [
            (f"{generation}/{r}", self.spark.read.schema(RECORD).parquet(path).agg(F.min("earliest")).first()[0])
            for r, path in records.items() if self.store.fs.exists(path)
        ]

    def _read(self, table: ChangeTable, generation: str, run: str, new: list[tuple], known: list) -> None:
        bars = read_bars(self.spark, *([f[0] for f in new] if known else [self.source]))
        low, high, earliest, size = bars.agg(F.min("batch_id"), F.max("batch_id"), F.min("trade_date"), F.count("*")).first()
        again = [k.path for k in known if low is not None and k.low is not None and k.low <= high and k.high >= low]
        # Spark's own number of tasks, and more for a feed that would fill them
        tasks = size // TASK_ROWS
        cells = classify_cells(bars, tasks if tasks > int(self.spark.conf.get("spark.sql.shuffle.partitions")) else None)
        if again:
            batches = bars.select("batch_id").distinct()
            before = read_bars(self.spark, *again).where(F.col("batch_id").between(low, high)).join(batches, "batch_id", "left_semi")
            repeated = before.select(*CELL, "batch_id").intersect(bars.select(*CELL, "batch_id")).groupBy(*CELL).agg(F.count("*").alias("again"))
            same = [cells[c].eqNullSafe(repeated[c]) for c in CELL]
            counted = F.col("n_deliveries") - F.coalesce("again", F.lit(0))
            cells = cells.join(repeated, same, "left").select(*[cells[c] for c in cells.columns if c != "n_deliveries"], counted.alias("n_deliveries"))
        record = self._record(generation, run)
        if not self.store.fs.exists(f"{record}/_SUCCESS"):
            self.spark.createDataFrame([(*f, low, high, earliest) for f in new], RECORD).write.mode("append").parquet(record)
        # The partition column leads, so the writer keeps this order instead of re-sorting by ``usable`` alone.
        ordered = cells.withColumn("usable", F.col("reason").isNull()).sortWithinPartitions("usable", "field", "ticker", "trade_date")
        table.commit(ordered, run)
