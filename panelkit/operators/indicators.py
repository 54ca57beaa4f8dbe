"""The project's relative-strength indicator.

Not the textbook smoothed RSI: returns are split by sign *before* the rolling
mean, so ``gain`` is the mean of the last ``window`` positive returns and
``loss`` the mean of the last ``window`` negative returns, however old. Zero
returns join neither side, and each side is NULL until it has ``window``
values. ``rsi = 100 - 100 / (1 + gain / |loss|)``.

Because the values may be arbitrarily old, a ticker's history is never cut by
date. Both windows are keyed by ticker: the rows are hash-partitioned by
``ticker`` once, which satisfies the ``(ticker, sign)`` window and the running
``ticker`` window alike (left to itself, Spark would partition the first by
``(ticker, sign)`` and shuffle again for the second). A ticker's rows are
bounded by the calendar length, so no window partition grows with the number
of tickers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _signed_mean(r: Column, window: int, w_sign: Window) -> Column:
    frame = w_sign.rowsBetween(1 - window, 0)
    return F.when(F.count(r).over(frame) == window, F.avg(r).over(frame))


def rsi_from_means(gain: Column, loss: Column) -> Column:
    return F.lit(100.0) - F.try_divide(F.lit(100.0), F.lit(1.0) + F.try_divide(gain, F.abs(loss)))


def signed_rolling_means(
    features: DataFrame,
    windows: Sequence[int] = (14,),
    ret_col: str = "ret_1d",
    order_col: str = "date",
) -> DataFrame:
    """Add ``gain_{w}`` and ``loss_{w}`` for each window ``w``.

    The carried means are the latest signed means at or before each row.
    """
    windows = [int(w) for w in windows]
    if not windows or any(w <= 0 for w in windows):
        raise ValueError("windows must be positive integers")
    r = F.col(ret_col)
    with_sign = features.repartition("ticker").withColumn("_sign", F.signum(r))
    w_sign = Window.partitionBy("ticker", "_sign").orderBy(order_col)
    means = with_sign.select(
        "*", *[_signed_mean(r, w, w_sign).alias(f"_m{w}") for w in windows]
    )
    run = Window.partitionBy("ticker").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    carried = []
    for w in windows:
        m = F.col(f"_m{w}")
        carried.append(F.last(F.when(r > 0, m), ignorenulls=True).over(run).alias(f"gain_{w}"))
        carried.append(F.last(F.when(r < 0, m), ignorenulls=True).over(run).alias(f"loss_{w}"))
    out = means.select(*features.columns, *carried)
    return out


def add_rsi(
    features: DataFrame,
    windows: Sequence[int] = (14,),
    ret_col: str = "ret_1d",
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Add one indicator column per window (``rsi`` for a single window)."""
    windows = [int(w) for w in windows]
    if names is None:
        names = ["rsi"] if len(windows) == 1 else [f"rsi_{w}" for w in windows]
    means = signed_rolling_means(features, windows, ret_col)
    cols = [rsi_from_means(F.col(f"gain_{w}"), F.col(f"loss_{w}")).alias(n) for w, n in zip(windows, names)]
    return means.select(*features.columns, *cols)
