"""Rule-based strategies against the equal-weight benchmark.

A strategy maps each row's signal to a position (1 held, 0 flat) for the next
day; ``strategy_ret = fwd_ret_1d * position`` with no costs. The daily return
of a strategy is the mean of ``strategy_ret`` over *all* rows of the date,
flat rows counting 0, so one holding among 100 rows weighs 1/100. The
benchmark is the mean ``fwd_ret_1d`` over the same rows.

All strategies and the benchmark come out of one ``groupBy('date')`` with one
average per series, then ``unpivot`` to long form; compounding and metrics
are keyed by series. Inputs are never modified.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import TRADING_DAYS, threshold_signal
from panelkit.operators import performance

BENCHMARK = "benchmark"

# Strategies that share one grouped pass; more are evaluated in further passes.
GRID_BLOCK = 256


def threshold_positions(df: DataFrame, below: float = 30.0, signal: str = "rsi") -> DataFrame:
    """Add ``position``: 1 when the signal is strictly below ``below``."""
    return df.withColumn("position", threshold_signal(signal, below))


def custom_positions(
    df: DataFrame, rule: Callable[[Column], Column], signal: str = "rsi"
) -> DataFrame:
    """Add ``position`` from a caller's rule; fractions and short positions count in full.

    ``rule`` takes and returns a Column, so a built-in expression or a
    ``pandas_udf`` both fit. A NULL result counts as flat.
    """
    return df.withColumn("position", F.coalesce(F.nanvl(rule(F.col(signal)).cast("double"), F.lit(0.0)), F.lit(0.0)))


def position_returns(df: DataFrame, ret_col: str = "fwd_ret_1d") -> DataFrame:
    """Add ``strategy_ret = ret * position``."""
    return df.withColumn("strategy_ret", F.col(ret_col) * F.col("position"))


def daily_series(
    df: DataFrame,
    strategies: Mapping[str, Column],
    ret_col: str = "fwd_ret_1d",
    benchmark: str | None = BENCHMARK,
) -> DataFrame:
    """Long daily returns ``(series, date, ret)`` of the benchmark and strategies.

    ``strategies`` maps a series name to its position column.
    """
    ret = F.col(ret_col)
    aggs = []
    values = []
    if benchmark is not None:
        aggs.append(F.avg(ret).alias("_b"))
        values.append(F.col("_b").alias(benchmark))
    for i, (name, position) in enumerate(strategies.items()):
        aggs.append(F.avg(ret * position.cast("double")).alias(f"_s{i}"))
        values.append(F.col(f"_s{i}").alias(name))
    wide = df.groupBy("date").agg(*aggs)
    return wide.unpivot(["date"], values, "series", "ret").select("series", "date", "ret")


def backtest(daily: DataFrame) -> dict[str, DataFrame]:
    """Growth curves, yearly returns and metrics of every series."""
    return {
        "curves": performance.growth_curve(daily).drop("rn"),
        "yearly": performance.calendar_returns(daily),
        "metrics": performance.series_metrics(daily),
    }


def side_by_side_years(yearly: DataFrame, left: str, right: str) -> DataFrame:
    """Yearly percent returns of two series as columns, left-aligned on years."""
    a = yearly.filter(F.col("series") == left).select("year", F.col("return_pct").alias("left_pct"))
    b = yearly.filter(F.col("series") == right).select("year", F.col("return_pct").alias("right_pct"))
    return a.join(b, "year", "left")


def side_by_side_curves(curves: DataFrame, left: str, right: str) -> DataFrame:
    """Growth of two series as columns, left-aligned on the left series' dates."""
    a = curves.filter(F.col("series") == left).select("date", F.col("growth").alias("left_growth"))
    b = curves.filter(F.col("series") == right).select("date", F.col("growth").alias("right_growth"))
    return a.join(b, "date", "left")


def position_turnover(positions: DataFrame) -> DataFrame:
    """Position changes per calendar year over ``(ticker, date, position)`` rows.

    A ticker's first row compares with flat, so holding on it is an entry.
    Returns ``(year, n_rows, n_held, n_entries, n_exits, turnover)`` where
    ``turnover = (n_entries + n_exits) / n_rows``. The change flags come from
    one window per ticker; the yearly counts combine map-side.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    pos = F.col("position")
    prev = F.coalesce(F.lag(pos).over(w), F.lit(0))
    flagged = positions.select(
        "date",
        pos.alias("position"),
        F.when(pos > prev, 1).otherwise(0).alias("entry"),
        F.when(pos < prev, 1).otherwise(0).alias("exit"),
    )
    counts = flagged.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sum("position").cast("bigint").alias("n_held"),
        F.sum("entry").cast("bigint").alias("n_entries"),
        F.sum("exit").cast("bigint").alias("n_exits"),
    )
    return counts.withColumn(
        "turnover", (F.col("n_entries") + F.col("n_exits")) / F.col("n_rows")
    )


def walk_forward(daily: DataFrame, specs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Choose a strategy for each year by the returns before it, and report what it then earned.

    ``daily`` holds ``(strategy_id, date, ret)``, ``specs`` ``(strategy_id, name)`` and ``benchmark``
    ``(date, ret)``. The highest ratio of mean to deviation wins; ratios that agree to nine decimals tie
    and the smallest id wins. A year without a candidate earns 0. Running moments give every ratio in one pass
    over a strategy's days, so rows of a year or later never meet its choice.
    """
    year = F.year("date").alias("year")
    so_far = Window.partitionBy("strategy_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    ratio = F.try_divide(F.avg("ret").over(so_far) * TRADING_DAYS, F.stddev_samp("ret").over(so_far) * math.sqrt(TRADING_DAYS))
    ratios = daily.select("strategy_id", "date", ratio.alias("ratio"))
    at_end = ratios.groupBy("strategy_id", year).agg(F.max_by("ratio", "date").alias("train_sharpe"))
    years = benchmark.select(year).distinct()
    following = years.select(F.lead("year").over(Window.orderBy("year")).alias("next"), "year").where("next IS NOT NULL")
    ranked = F.struct(F.round("train_sharpe", 9).alias("ratio"), (-F.col("strategy_id")).alias("first"), "train_sharpe")
    best = F.max(F.when(F.col("train_sharpe").isNotNull(), ranked)).alias("best")
    choice = following.join(at_end, "year", "left").groupBy(F.col("next").alias("year")).agg(best)
    choice = choice.select("year", (-F.col("best.first")).alias("strategy_id"), "best.train_sharpe")
    earned = performance.calendar_returns(daily, ["strategy_id"]).select("strategy_id", "year", "return_pct")
    market = performance.calendar_returns(benchmark, []).select("year", F.col("return_pct").alias("benchmark_pct"))
    out = choice.join(earned, ["strategy_id", "year"], "left").join(specs.select("strategy_id", "name"), "strategy_id", "left").join(market, "year")
    return out.select("year", "strategy_id", "name", "train_sharpe", F.coalesce("return_pct", F.lit(0.0)).alias("return_pct"), "benchmark_pct")
