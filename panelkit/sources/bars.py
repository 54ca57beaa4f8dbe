"""Vendor bars: read, resolve deliveries to current values, ingest and profile.

A *cell* is one ``(ticker, trade_date, field)``. The same cell can arrive in
several deliveries (batches); the current row is the one received last, ties
going to the larger ``batch_id``. NULL and NaN both mean missing, and a
current missing value hides any older price.

Current values alone are a ``groupBy`` on the cell with ``max_by`` over a fixed-width
delivery order (arrival microseconds and batch packed into one
``decimal(38,0)``, computed once per row), so Spark runs a hash aggregate that
combines map-side before the shuffle, which collapses a cell that is
re-delivered with every batch (the benchmark fund carries a large share of all
rows). The full resolution also counts distinct batches per cell, which no
partial aggregate can shrink below one row per delivery, so it partitions the rows
once and sorts them by cell and batch; both aggregation levels read them in that order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.columns import missing_to_null

CELL = ["ticker", "trade_date", "field"]

# Field labels a vendor frame carries, spelled exactly as delivered.
FIELDS = ("Open", "High", "Low", "Close", "Adj Close", "Volume")

# Declared bars schema: column name and the accepted Spark type names.
BARS_COLUMNS = {
    "ticker": ("string",),
    "trade_date": ("date",),
    "field": ("string",),
    "value": ("double", "float", "decimal", "bigint", "int"),
    "batch_id": ("bigint", "int"),
    "received_at": ("timestamp", "timestamp_ntz"),
}


def validate_bars_schema(bars: DataFrame) -> None:
    """Raise ``ValueError`` unless ``bars`` has the declared columns and types."""
    types = {f.name: f.dataType.simpleString() for f in bars.schema.fields}
    problems = []
    for name, accepted in BARS_COLUMNS.items():
        if name not in types:
            problems.append(f"missing column {name}")
        elif not types[name].split("(")[0] in accepted:
            problems.append(f"column {name} has type {types[name]}, expected {accepted[0]}")
    if problems:
        raise ValueError("bars schema: " + "; ".join(problems))


def read_bars(spark: SparkSession, *paths: str) -> DataFrame:
    """Read a bars table, or some of its files, and normalise the column types."""
    bars = spark.read.parquet(*paths)
    validate_bars_schema(bars)
    return bars.select(
        "ticker",
        "trade_date",
        "field",
        F.col("value").cast("double").alias("value"),
        F.col("batch_id").cast("bigint").alias("batch_id"),
        "received_at",
    )


# Offsets of the delivery order: batch ids shifted to be non-negative, and
# the arrival scaled past any shifted batch id.
_BATCH_SHIFT = 2**63
_ARRIVAL_SCALE = 10**20


def delivery_order(received: str = "received_at", batch: str = "batch_id") -> F.Column:
    """Total order of deliveries: later arrival first, then larger batch.

    ``micros(received) * 1e20 + (batch + 2**63)`` as ``decimal(38,0)``; arrival
    microseconds need 17 digits, so the value stays within 38 digits.
    """
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {received})")
    dec = "decimal(38,0)"
    return micros.cast(dec) * F.lit(str(_ARRIVAL_SCALE)).cast(dec) + (
        F.col(batch).cast(dec) + F.lit(str(_BATCH_SHIFT)).cast(dec)
    )


def _with_order(bars: DataFrame) -> DataFrame:
    """``bars`` with the delivery order in ``_order`` and missing values as NULL."""
    return bars.withColumn("value", missing_to_null("value")).withColumn("_order", delivery_order())


def _current_aggs() -> list[F.Column]:
    """Aggregates over :func:`_with_order` rows picking the current delivery."""
    order = F.col("_order")
    return [
        F.max_by(F.col("value"), order).alias("value"),
        F.max_by(F.col("batch_id"), order).alias("batch_id"),
        F.max_by(F.col("received_at"), order).alias("received_at"),
    ]


def current_values(bars: DataFrame, fields: Iterable[str] | None = None) -> DataFrame:
    """One row per cell with the value, batch and arrival of its current row.

    ``value`` is NULL when the current delivery is missing (NULL or NaN).
    """
    if fields is not None:
        bars = bars.filter(F.col("field").isin(list(fields)))
    return _with_order(bars).groupBy(*CELL).agg(*_current_aggs())


def current_closes(bars: DataFrame, field: str = "Close") -> DataFrame:
    """Current present close per ticker and day: ``(ticker, date, close)``.

    Only the exact ``field`` label counts; zero is a valid close.
    """
    cur = current_values(bars, [field])
    return cur.filter(F.col("value").isNotNull()).select(
        "ticker", F.col("trade_date").alias("date"), F.col("value").alias("close")
    )


def values_by_arrival(bars: DataFrame, field: str = "Close") -> DataFrame:
    """What each price was worth from which day on: ``(ticker, date, known_on, close)``.

    One row per ticker, date and day on which deliveries of it arrived, with the last of that day; NULL
    when it was missing. A price that comes with every batch combines before the shuffle.
    """
    rows = _with_order(bars.filter(F.col("field") == field))
    last = rows.groupBy("ticker", F.col("trade_date").alias("date"), F.to_date("received_at").alias("known_on"))
    return last.agg(F.max_by("value", "_order").alias("close"))


def resolve_cells(bars: DataFrame, tasks: int | None = None) -> DataFrame:
    """Current row of every cell plus the number of distinct deliveries seen, worked out by ``tasks`` tasks.

    One shuffle by ticker and day, which keeps the fields of a day side by side, and one sort by cell and
    batch: deliveries and then cells are told apart while reading in that order, so a task holds its
    rows once and no table of groups.
    """
    days = ["ticker", "trade_date"]
    dealt = bars.repartition(*days) if tasks is None else bars.repartition(tasks, *days)
    arrived = dealt.withColumn("value", missing_to_null("value"))
    deliveries = arrived.groupBy(*CELL, "batch_id").agg(F.max(F.struct("received_at", "value")).alias("last"))
    current = F.max(F.struct("last.received_at", "batch_id", "last.value")).alias("current")
    cells = deliveries.groupBy(*CELL).agg(current, F.count("batch_id").alias("n_deliveries"))
    return cells.select(*CELL, "current.value", "current.batch_id", "current.received_at", "n_deliveries")


def _quarantine_reason() -> F.Column:
    v = F.col("value")
    return (
        F.when(F.col("ticker").isNull() | F.col("trade_date").isNull() | F.col("field").isNull(), "null_key")
        .when(v.isNull(), "missing")
        .when((v == float("inf")) | (v == float("-inf")), "infinite")
        .when(v < 0, "negative")
    )


def classify_cells(bars: DataFrame, tasks: int | None = None) -> DataFrame:
    """Resolved cells with ``reason``: NULL when usable, else why not.

    ``reason`` is ``null_key``, ``missing``, ``infinite`` or ``negative``.
    """
    validate_bars_schema(bars)
    return resolve_cells(bars, tasks).withColumn("reason", _quarantine_reason())


CLEAN_COLUMNS = [*CELL, "value", "batch_id", "received_at", "n_deliveries"]


def clean_cells(cells: DataFrame) -> DataFrame:
    """Usable cells: current value present, finite and not negative (zero kept)."""
    return cells.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def quarantined_cells(cells: DataFrame) -> DataFrame:
    """Unusable cells with their reason."""
    return cells.filter(F.col("reason").isNotNull()).select(*CLEAN_COLUMNS, "reason")


def closes_from_cells(cells: DataFrame, field: str = "Close") -> DataFrame:
    """Current present values of one field from resolved cells."""
    return cells.filter((F.col("field") == field) & F.col("value").isNotNull()).select(
        "ticker", F.col("trade_date").alias("date"), F.col("value").alias("close")
    )


def ingest_bars(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split resolved cells into a clean table and a quarantine with reasons."""
    cells = classify_cells(bars)
    return clean_cells(cells), quarantined_cells(cells)


def bar_quality(bars: DataFrame) -> DataFrame:
    """Per-ticker data quality of the raw feed.

    Rows equal in ``(batch_id, field, ticker, trade_date)`` are copies, so a
    distinct row is a distinct delivery of a cell. Rows are hash-partitioned by
    cell once; the per-delivery and per-cell levels run inside that
    partitioning, and only the per-ticker level (partially combined) shuffles
    again.
    """
    value = missing_to_null("value")
    deliveries = bars.repartition(*CELL).groupBy(*CELL, "batch_id").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.max("received_at").alias("received_at"),
        F.max(value).alias("value"),
    )
    late = F.datediff(F.to_date("received_at"), F.col("trade_date")) > 1
    cells = deliveries.groupBy(*CELL).agg(
        F.sum("n_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        # Two or more distinct values (missing counting as one) without a
        # distinct aggregate: a missing and a present delivery, or two
        # present values that differ.
        (
            (F.max(F.col("value").isNull()) & F.max(F.col("value").isNotNull()))
            | (F.min("value") != F.max("value"))
        ).alias("revised"),
        F.max_by(F.col("value"), delivery_order()).alias("cur_value"),
        F.sum(F.when(late, 1).otherwise(0)).alias("n_late"),
    )
    return cells.groupBy("ticker").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        (F.sum("n_rows") - F.sum("n_distinct")).cast("bigint").alias("n_repeats"),
        F.count(F.lit(1)).cast("bigint").alias("n_cells"),
        F.sum(F.when(F.col("revised"), 1).otherwise(0)).cast("bigint").alias("n_revised"),
        F.sum(F.when(F.col("cur_value").isNull(), 1).otherwise(0)).cast("bigint").alias("n_missing"),
        F.sum(F.when((F.col("field") == "Close") & (F.col("cur_value") == 0), 1).otherwise(0))
        .cast("bigint")
        .alias("n_zero_close"),
        F.sum("n_late").cast("bigint").alias("n_late"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )


def approx_tickers_per_year(bars: DataFrame, field: str = "Close", rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tickers with a delivered present value per year.

    HyperLogLog++ sketches merge map-side, so no task sees all tickers.
    """
    v = F.col("value")
    present = bars.filter((F.col("field") == field) & v.isNotNull() & ~F.isnan(v))
    return present.groupBy(F.year("trade_date").alias("year")).agg(
        F.approx_count_distinct("ticker", rsd=rsd).cast("bigint").alias("n_tickers")
    )

