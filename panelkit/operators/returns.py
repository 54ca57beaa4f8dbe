"""Trailing momentum returns and forward-return labels over a dense panel.

Input is the dense panel of :func:`panelkit.operators.panel.align_to_calendar`
(one row per ticker and calendar date from the ticker's first price), so a lag
of ``n`` rows is ``n`` calendar dates. Prices are forward-filled by default:
a gap earns 0 and the move lands on the next priced date, and a ticker earns 0
from its last price to the end of the calendar. A zero divisor gives NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import simple_return


def check_lookbacks(lookbacks: Sequence[int]) -> list[int]:
    """Lookbacks must be distinct positive integers."""
    out = [int(n) for n in lookbacks]
    if any(n <= 0 for n in out) or len(set(out)) != len(out):
        raise ValueError(f"lookbacks must be distinct positive integers, got {list(lookbacks)}")
    return out


def return_features(
    dense: DataFrame,
    lookbacks: Sequence[int] = (1,),
    *,
    fill: bool = True,
    horizon: int = 1,
) -> DataFrame:
    """``(ticker, date, fwd_ret_{h}d, ret_{n}d...)`` with complete rows only.

    ``fwd_ret_{h}d(t) = P(t+h)/P(t) - 1`` is dated on the signal day ``t``;
    ``ret_{n}d(t) = P(t)/P(t-n) - 1``. With an empty lookback list no row is
    dropped, so the label stays NULL where it cannot be computed.
    """
    lookbacks = check_lookbacks(lookbacks)
    if horizon <= 0:
        raise ValueError("horizon must be positive")
    price = F.col("filled") if fill else F.col("close")
    w = Window.partitionBy("ticker").orderBy("cal_idx")
    label = f"fwd_ret_{horizon}d"
    cols = [
        F.col("ticker"),
        F.col("date"),
        simple_return(F.lead(price, horizon).over(w), price).alias(label),
    ]
    names = [f"ret_{n}d" for n in lookbacks]
    cols += [simple_return(price, F.lag(price, n).over(w)).alias(c) for n, c in zip(lookbacks, names)]
    out = dense.select(*cols)
    if names:
        out = out.dropna(how="any", subset=[label, *names])
    return out


def trailing_returns(dense: DataFrame, n: int, *, fill: bool = True) -> DataFrame:
    """``(ticker, date, ret_{n}d)`` on rows where the return is defined."""
    check_lookbacks([n])
    price = F.col("filled") if fill else F.col("close")
    w = Window.partitionBy("ticker").orderBy("cal_idx")
    name = f"ret_{n}d"
    table = dense.select("ticker", "date", simple_return(price, F.lag(price, n).over(w)).alias(name))
    return table.filter(F.col(name).isNotNull())


def merge_features(left: DataFrame, right: DataFrame, keys: Sequence[str] = ("ticker", "date")) -> DataFrame:
    """One-to-one full outer merge of two feature tables on their keys."""
    return left.join(right, list(keys), "full_outer")


def slice_ticker(features: DataFrame, ticker: str, column: str = "ret_1d") -> DataFrame:
    """One ticker's ``(date, column)`` series."""
    return features.filter(F.col("ticker") == ticker).select("date", column)


def first_ticker_slice(features: DataFrame, column: str = "ret_1d") -> DataFrame:
    """The series of the smallest ticker (binary order) that has rows."""
    first = features.agg(F.min("ticker").alias("ticker"))
    return features.join(F.broadcast(first), "ticker").select("date", column)


def head_rows(features: DataFrame, n: int = 5, keys: Sequence[str] = ("ticker", "date")) -> DataFrame:
    """The first ``n`` rows in key order, with their position ``rn``."""
    top = features.orderBy(*keys).limit(n)
    return top.withColumn("rn", F.row_number().over(Window.orderBy(*keys)).cast("int"))
