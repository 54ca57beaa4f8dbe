"""Portfolio series: equal-weight returns, growth, calendar returns and metrics.

Series are long: ``(series, date, ret)``, where ``series`` names a portfolio.
Every operator is keyed by a list of columns (``series``, ``ticker`` or
``strategy_id``), so many series share one pass. Compounding runs after the
daily aggregate, on at most one row per key and calendar date.

Metrics over a series ``r(1..N)`` with growth ``G(k) = prod(1 + r)`` over the
first ``k`` days:

* ``cagr_pct = ((G(N) / G(2)) ** (252 / N) - 1) * 100`` divides by the second
  growth value (the first two daily returns drop out, yet all ``N`` days
  count); NULL when ``N < 2`` or ``G(2) = 0``, and like the next one when it
  would raise a negative value to a power.
* ``cagr_full_pct = (G(N) ** (252 / N) - 1) * 100``.
* ``annual_return = mean(r) * 252``, ``annual_vol = stddev_samp(r) * sqrt(252)``
  and ``sharpe`` their ratio with no risk-free rate, NULL when ``N < 2`` or the
  volatility is 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import TRADING_DAYS


def equal_weight_returns(features: DataFrame, ret_col: str = "fwd_ret_1d") -> DataFrame:
    """Mean return across the rows of each date: ``(date, ret, n_tickers)``."""
    return features.groupBy("date").agg(
        F.avg(ret_col).alias("ret"), F.count(F.lit(1)).cast("bigint").alias("n_tickers")
    )


def growth_curve(daily: DataFrame, keys: Sequence[str] = ("series",)) -> DataFrame:
    """Add ``growth``, the running product of ``1 + ret``, and position ``rn``."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("date")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        *keys,
        "date",
        "ret",
        F.product(F.lit(1.0) + F.col("ret")).over(run).alias("growth"),
        F.row_number().over(w).alias("rn"),
    )


def calendar_returns(daily: DataFrame, keys: Sequence[str] = ("series",)) -> DataFrame:
    """Compounded percent return per key and calendar year, partial years kept."""
    keys = list(keys)
    return daily.groupBy(*keys, F.year("date").alias("year")).agg(
        ((F.product(F.lit(1.0) + F.col("ret")) - 1.0) * 100.0).alias("return_pct"),
        F.count(F.lit(1)).cast("bigint").alias("n_days"),
    )


def ytd_returns(daily: DataFrame, keys: Sequence[str] = ("series",)) -> DataFrame:
    """Running year-to-date percent return, restarting each calendar year."""
    keys = list(keys)
    year = F.year("date")
    w = Window.partitionBy(*keys, year).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        *keys,
        "date",
        ((F.product(F.lit(1.0) + F.col("ret")).over(w) - 1.0) * 100.0).alias("ytd_pct"),
    )


def series_endpoints(curve: DataFrame, keys: Sequence[str] = ("series",)) -> DataFrame:
    """Length, second growth value and last growth value per key."""
    keys = list(keys)
    return curve.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_days"),
        F.max(F.when(F.col("rn") == 2, F.col("growth"))).alias("second_growth"),
        F.max_by("growth", "date").alias("last_growth"),
    )


def series_metrics(daily: DataFrame, keys: Sequence[str] = ("series",)) -> DataFrame:
    """Growth rate and Sharpe ratio per key, unrounded."""
    keys = list(keys)
    curve = growth_curve(daily, keys)
    agg = curve.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_days"),
        F.max(F.when(F.col("rn") == 2, F.col("growth"))).alias("g2"),
        F.max_by("growth", "date").alias("final_growth"),
        F.avg("ret").alias("mean_ret"),
        F.stddev_samp("ret").alias("sd_ret"),
    )
    n = F.col("n_days")
    g2 = F.col("g2")
    gn = F.col("final_growth")
    exponent = F.lit(float(TRADING_DAYS)) / n
    ratio = F.try_divide(gn, g2)
    cagr = F.when((n >= 2) & (g2 != 0) & (ratio >= 0), (F.pow(ratio, exponent) - 1.0) * 100.0)
    cagr_full = F.when(gn >= 0, (F.pow(gn, exponent) - 1.0) * 100.0)
    annual_return = F.col("mean_ret") * float(TRADING_DAYS)
    annual_vol = F.col("sd_ret") * math.sqrt(TRADING_DAYS)
    return agg.select(
        *keys,
        "n_days",
        "final_growth",
        cagr.alias("cagr_pct"),
        cagr_full.alias("cagr_full_pct"),
        annual_return.alias("annual_return"),
        annual_vol.alias("annual_vol"),
        F.when(n >= 2, F.try_divide(annual_return, annual_vol)).alias("sharpe"),
    )


def max_drawdowns(curve: DataFrame, keys: Sequence[str] = ("series",)) -> DataFrame:
    """Deepest fall of ``growth`` below its running peak, per key.

    ``drawdown(t) = growth(t) / max(1, growth up to t) - 1``; the investment starts at 1. Returns the keys,
    ``n_days``, ``max_drawdown_pct`` (at most 0; 0 when growth never falls),
    ``peak_date`` (the latest date at or before the trough where growth stood
    at its running peak, NULL when it fell from the start) and ``trough_date`` (the earliest date of the deepest
    drawdown). Both windows share one sort per key, and a key holds at most
    one row per calendar date.
    """
    keys = list(keys)
    run = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    dd = curve.select(*keys, "date", (F.col("growth") / F.greatest(F.max("growth").over(run), F.lit(1.0)) - 1.0).alias("dd"))
    at_peak = F.when(F.col("dd") == 0, F.col("date"))
    marked = dd.select(*keys, "date", "dd", F.last(at_peak, ignorenulls=True).over(run).alias("peak_date"))
    worst = marked.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_days"),
        F.min(F.struct("dd", "date", "peak_date")).alias("w"),
    )
    return worst.select(
        *keys,
        "n_days",
        (F.col("w.dd") * 100.0).alias("max_drawdown_pct"),
        F.col("w.peak_date").alias("peak_date"),
        F.col("w.date").alias("trough_date"),
    )

