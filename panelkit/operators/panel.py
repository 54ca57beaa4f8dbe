"""Price panels: calendars, alignment, density filters and reshaping.

A panel is long: ``(ticker, date, close)``, unique per ``(ticker, date)``.
The trading calendar is the set of distinct priced dates; lags count its rows,
not a ticker's own observations or elapsed days.

Alignment gives every ticker a row on every calendar date. Instead of pairing
every ticker with every date, it walks each ticker's *sparse* prices once
(one exchange by ticker), and each price row generates the calendar slots up
to the next price with ``explode(sequence(...))``. The generated rows keep the
ticker partitioning, so later per-ticker windows need only a local sort.

Size bounds: the calendar holds at most one row per day of the requested
range, independent of the number of tickers; adaptive execution broadcasts it
by its measured size. A ticker's rows are bounded by
the calendar too, which bounds every per-ticker window partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import quoted


def parse_day(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def date_range(df: DataFrame, start: str | None, end: str | None, column: str = "date") -> DataFrame:
    """Keep the half-open range ``start <= date < end``; None leaves a side open."""
    if start is not None:
        df = df.filter(F.col(column) >= F.lit(parse_day(start)))
    if end is not None:
        df = df.filter(F.col(column) < F.lit(parse_day(end)))
    return df


def restrict_tickers(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Semi-join on ``ticker``: keep rows whose ticker is in ``tickers``."""
    return df.join(tickers.select("ticker").distinct(), "ticker", "left_semi")


def calendar_index(prices: DataFrame, column: str = "date") -> DataFrame:
    """Trading calendar ``(cal_idx, date, n_cal)`` with 0-based positions.

    Distinct dates are combined map-side, then gathered into one sorted array:
    at most one entry per calendar day of the panel's span.
    """
    dates = prices.select(F.col(column).alias("date")).distinct()
    gathered = dates.agg(F.sort_array(F.collect_list("date")).alias("dates"))
    return gathered.select(
        F.posexplode("dates").alias("cal_idx", "date"), F.size("dates").alias("n_cal")
    )


def align_to_calendar(
    prices: DataFrame,
    calendar: DataFrame,
    *,
    leading: bool = True,
    min_obs: int = 0,
) -> DataFrame:
    """Dense panel ``(ticker, cal_idx, date, close, filled)``.

    ``prices`` holds ``(ticker, date, close)`` with every date in ``calendar``.
    Each ticker gets one row per calendar date from its first price to the
    last calendar date (from the first calendar date when ``leading``).
    ``close`` is the day's price or NULL; ``filled`` carries the last known
    price forward without limit and is NULL before the first price.
    Tickers with fewer than ``min_obs`` present prices are dropped inside the
    same per-ticker walk, after the calendar was taken from all of them.
    """
    cal = calendar
    keyed = prices.select("ticker", "date", "close").join(cal, "date")
    w = Window.partitionBy("ticker").orderBy("cal_idx")
    walked = keyed.select(
        "ticker",
        F.col("cal_idx").alias("price_idx"),
        F.col("close").alias("price"),
        F.coalesce(F.lead("cal_idx").over(w), F.col("n_cal")).alias("stop_idx"),
        (F.row_number().over(w) == 1).alias("is_first"),
        F.count("close").over(Window.partitionBy("ticker")).alias("n_obs"),
    )
    if min_obs > 0:
        walked = walked.filter(F.col("n_obs") >= min_obs)
    lo = F.when(F.col("is_first") & F.lit(leading), F.lit(0)).otherwise(F.col("price_idx"))
    slots = walked.select(
        "ticker",
        "price_idx",
        "price",
        F.explode(F.sequence(lo, F.col("stop_idx") - 1)).alias("cal_idx"),
    )
    dense = slots.select(
        "ticker",
        "cal_idx",
        F.when(F.col("cal_idx") == F.col("price_idx"), F.col("price")).alias("close"),
        F.when(F.col("cal_idx") >= F.col("price_idx"), F.col("price")).alias("filled"),
    )
    return dense.join(cal.select("cal_idx", "date"), "cal_idx").select(
        "ticker", "cal_idx", "date", "close", "filled"
    )


def observation_counts(prices: DataFrame) -> DataFrame:
    """Non-missing prices per ticker with the first and last priced date."""
    present = prices.filter(F.col("close").isNotNull())
    return present.groupBy("ticker").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_obs"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def dense_tickers(prices: DataFrame, min_obs: int = 100) -> DataFrame:
    """Tickers with at least ``min_obs`` present prices: ``(ticker, n_obs)``."""
    counts = prices.filter(F.col("close").isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_obs")
    )
    return counts.filter(F.col("n_obs") >= min_obs)


def daily_counts(prices: DataFrame) -> DataFrame:
    """Distinct tickers priced per calendar date: ``(date, n_priced)``."""
    return prices.filter(F.col("close").isNotNull()).groupBy("date").agg(
        F.countDistinct("ticker").cast("bigint").alias("n_priced")
    )


def panel_coverage(panel: DataFrame) -> DataFrame:
    """Per ticker: priced span, prices held and calendar days missing within it.

    The panel holds every calendar date for each ticker, so the latest date of
    a ticker's rows is the calendar's last date.
    """
    place = F.row_number().over(Window.partitionBy("ticker").orderBy("date"))
    placed = panel.select("ticker", "date", "close", F.when(F.col("close").isNotNull(), place).alias("place"))
    priced = F.when(F.col("close").isNotNull(), F.col("date"))
    return placed.groupBy("ticker").agg(
        F.min(priced).alias("first_date"),
        F.max(priced).alias("last_date"),
        F.count("close").cast("bigint").alias("n_obs"),
        (F.max("place") - F.min("place") + 1 - F.count("close")).cast("bigint").alias("n_gaps"),
        F.max("date").alias("_cal_last"),
    ).filter(F.col("n_obs") > 0).select(
        "ticker",
        "first_date",
        "last_date",
        "n_obs",
        "n_gaps",
        (F.col("last_date") == F.col("_cal_last")).alias("trails_end"),
    )


def long_to_wide(panel: DataFrame, tickers: Sequence[str], value: str = "close") -> DataFrame:
    """One row per date and one column per ticker, in the given ticker order.

    The ticker list is the only metadata that passes through the driver. Rows are dealt by date before
    the pivot, to more tasks the more tickers there are, so a task holds wide rows of a few dates alone.
    """
    tickers = list(tickers)
    by_date = panel.select("ticker", "date", value).repartition(1 + len(tickers) // 50, "date")
    return by_date.groupBy("date").pivot("ticker", tickers).agg(F.first(value))


def wide_to_long(wide: DataFrame, date_column: str = "date", value: str = "close") -> DataFrame:
    """Turn ticker columns back into ``(ticker, date, value)`` rows, NULLs kept."""
    tickers = [c for c in wide.columns if c != date_column]
    values = [quoted(t).alias(t) for t in tickers]
    long = wide.unpivot([quoted(date_column).alias("date")], values, "ticker", value)
    return long.select("ticker", "date", value)
