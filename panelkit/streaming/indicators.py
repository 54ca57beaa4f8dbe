"""The indicator table kept current as deliveries arrive, in scheduled runs or as a stream.

Both keep each ticker's history in pieces (see :mod:`panelkit.operators.indicator_pieces`) and store only the
pieces that a run changes. Scheduled runs read the pieces from the stored table; the stream holds them in Spark's
keyed state, so a micro-batch reads no stored table at all. Whatever the order and grouping of
deliveries, the result equals the table computed from all of them at once. The universe, the trading calendar
and the least number of prices are applied on reading, so tickers may join or leave at any time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from panelkit.functions.columns import missing_to_null
from panelkit.operators import panel
from panelkit.operators.indicator_pieces import PIECE, as_rows, deliveries_of, indicator_table, renew, renewed_pieces, stored_piece
from panelkit.sources.store import ChangeTable
from panelkit.streaming.closes import close_deliveries, stream_runs

DELIVERY = "ticker string, day int, close double, arrived bigint, batch bigint"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class IndicatorTable:
    """Stored pieces of every ticker's indicator, and the table read from them."""

    def __init__(self, spark: SparkSession, root: str, universe: DataFrame, *, start: str, end: str, min_obs: int, window: int):
        self.spark = spark
        self.pieces = ChangeTable(spark, f"{root}/pieces", ["ticker", "piece"])
        self.universe = universe.select("ticker").distinct()
        self.start, self.end = start, end
        self.min_obs, self.window = min_obs, window

    def current(self) -> DataFrame:
        pieces = self.pieces.current()
        if pieces is None:
            pieces = self.spark.createDataFrame([], f"ticker string, piece int, {PIECE}")
        return indicator_table(pieces, self.universe, self.min_obs)


class IndicatorRefresh(IndicatorTable):
    """Scheduled refresh: each run reads and renews only pieces from its earliest delivered day on."""

    def apply(self, rows: DataFrame, run_id: str) -> bool:
        """Apply one run; returns False when it was applied before."""
        if run_id in self.pieces.applied():
            return False
        closes = panel.date_range(close_deliveries(rows), self.start, self.end)
        deliveries = closes.select(
            "ticker", F.unix_date("date").alias("day"), "close", _micros("updated_at").alias("arrived"), F.col("last_batch_id").alias("batch")
        ).persist()
        self.pieces.commit(renew(self.pieces.current(), deliveries, self.window), run_id)
        deliveries.unpersist()
        return True


def _micros(column: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {column})")


class IndicatorState(StatefulProcessor):
    """Spark's keyed state of one ticker: its pieces by number."""

    def __init__(self, window: int):
        self.window = window

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.pieces = handle.getMapState("pieces", "piece int", PIECE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        deliveries = [d for part in rows for d in deliveries_of(part)]
        held = [number for (number,) in self.pieces.keys()]
        changed = renewed_pieces(held, lambda n: stored_piece(self.pieces.getValue((n,))), deliveries, self.window)
        for number, piece in changed.items():
            self.pieces.updateValue((number,), piece)
        yield as_rows(key[0], changed)

    def close(self) -> None:
        pass


class IndicatorStream(IndicatorTable):
    """Streamed refresh: micro-batches go through keyed state, and changed pieces are added to the stored table."""

    def apply(self, changed: DataFrame, run_id: str) -> bool:
        if run_id in self.pieces.applied():
            return False
        self.pieces.commit(changed, run_id)
        return True

    def _through_state(self, stream: DataFrame) -> DataFrame:
        closes = panel.date_range(stream.where("field = 'Close'"), self.start, self.end, "trade_date")
        deliveries = closes.select(
            "ticker", F.unix_date("trade_date").alias("day"), missing_to_null("value").alias("close"),
            _micros("received_at").alias("arrived"), F.col("batch_id").alias("batch"),
        )

        def latest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            """Thin out a ticker that comes with every batch before its rows meet in one task."""
            for part in parts:
                yield part.sort_values(["arrived", "batch"]).drop_duplicates(["ticker", "day"], keep="last")

        by_ticker = deliveries.mapInPandas(latest, DELIVERY).groupBy("ticker")
        return by_ticker.transformWithStateInPandas(IndicatorState(self.window), f"ticker string, piece int, {PIECE}", "Update", "None")

    def follow(
        self, landing: str, checkpoint: str, schema: T.StructType, files_per_batch: int = 1, bytes_per_batch: int | None = None
    ) -> None:
        """Work through everything that has arrived in ``landing`` since the last call, and stop."""
        before = self.spark.conf.get(STATE_STORE, None)
        self.spark.conf.set(STATE_STORE, ROCKS_DB)  # keyed map state needs this store
        try:
            stream_runs(self.spark, landing, self, checkpoint, schema, files_per_batch, self._through_state, bytes_per_batch)
        finally:
            if before is None:
                self.spark.conf.unset(STATE_STORE)
            else:
                self.spark.conf.set(STATE_STORE, before)
