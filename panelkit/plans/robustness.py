"""Jobs that ask whether research results would have held at the time.

A backtest over today's data flatters a rule in four ways: prices were corrected later, today's members are
the survivors, the best of many strategies is known only afterwards, and a model is scored on the rows that it was
fitted on. Each job here removes one of them. All take ``(spark, data_dir)`` as in :mod:`panelkit.plans.research`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.columns import threshold_signal
from panelkit.operators import backtest as bt
from panelkit.operators import forecast, panel, performance, returns, vintages
from panelkit.plans.research import BUY_BELOW, MIN_OBS, RSI_WINDOW, UNIVERSE_END, UNIVERSE_START, Research, grid_returns
from panelkit.sources import bars as bars_source
from panelkit.sources import members
from panelkit.sources import requests as price_requests

FORECAST_INPUTS = ("ret_1d", "ret_2d", "rsi")
FORECAST_ORIGINS = (0.0, 0.0, 50.0)


def signals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator and position of each feature row from the prices delivered by the end of its day, beside today's.

    The rule's growth under both positions is stored as ``signals_as_known_curves``.
    """
    r = Research(spark, data_dir)
    args = {**r.panel_args(UNIVERSE_START, UNIVERSE_END, MIN_OBS, "Close"), "rsi": RSI_WINDOW, "below": BUY_BELOW}

    def build() -> DataFrame:
        arrived = panel.restrict_tickers(bars_source.values_by_arrival(r.bars()), r.universe())
        calendar = panel.calendar_index(r.universe_panel())
        known = vintages.known_indicator(arrived, calendar, r.rsi, RSI_WINDOW)
        return r.rsi.join(known, ["ticker", "date"], "left").select(
            "ticker", "date", "fwd_ret_1d", "known_rsi", threshold_signal("known_rsi", BUY_BELOW).alias("known_position"),
            "rsi", threshold_signal("rsi", BUY_BELOW).alias("position"),
        )

    signals = r.store.snapshot("signals_as_known", args, build)
    daily = bt.daily_series(signals, {c: F.col(c) for c in ("known_position", "position")}, benchmark=None)
    r.store.snapshot("signals_as_known_curves", args, lambda: performance.growth_curve(daily).drop("rn"))
    return signals.drop("fwd_ret_1d")


def survivorship_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark of today's members beside that of the members listed on each date."""
    r = Research(spark, data_dir)
    args = r.panel_args(UNIVERSE_START, UNIVERSE_END, MIN_OBS, "Close")
    periods = r.store.snapshot("membership_periods", {"pages": r.state("member_pages")}, lambda: members.membership_periods(r.pages()))

    def features() -> DataFrame:
        return returns.return_features(r.build_universe_panel(UNIVERSE_START, UNIVERSE_END, MIN_OBS, universe=periods))

    rows = r.store.snapshot("listed_return_features", args, features)
    listed = F.exists("periods", lambda p: (F.col("date") >= p["start"]) & (p["end"].isNull() | (F.col("date") < p["end"])))
    marked = rows.join(periods, "ticker").select(
        "date", F.when(listed, F.col("fwd_ret_1d")).alias("then"), F.when(F.exists("periods", lambda p: p["end"].isNull()), F.col("fwd_ret_1d")).alias("now")
    )
    daily = marked.groupBy("date").agg(
        F.count("then").alias("n_then"), F.count("now").alias("n_now"), F.avg("then").alias("ret_then"), F.avg("now").alias("ret_now")
    ).where("n_then > 0 AND n_now > 0")
    long = daily.unpivot(["date"], [F.col("ret_then").alias("then"), F.col("ret_now").alias("now")], "series", "ret")
    growth = performance.growth_curve(long).groupBy("date").pivot("series", ["then", "now"]).agg(F.first("growth"))
    return daily.join(growth, "date").select(
        "date", "n_then", "n_now", "ret_then", "ret_now", F.col("then").alias("growth_then"), F.col("now").alias("growth_now")
    )


def return_forecast_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly coefficients and unseen-year scores of a linear forecast of the next day's return.

    The forecast of every row is stored as ``return_forecasts``.
    """
    r = Research(spark, data_dir)
    args = {**r.panel_args(UNIVERSE_START, UNIVERSE_END, MIN_OBS, "Close"), "rsi": RSI_WINDOW, "inputs": FORECAST_INPUTS}
    signal = r.rsi.where(F.col("rsi").isNotNull()).select("ticker", "date", "rsi")
    rows = r.features((1, 2)).join(signal, ["ticker", "date"]).select("ticker", "date", *FORECAST_INPUTS, "fwd_ret_1d")
    rows = r.store.snapshot("forecast_rows", args, lambda: rows)
    fits = r.store.snapshot("forecast_fits", args, lambda: forecast.yearly_fits(rows, FORECAST_INPUTS, "fwd_ret_1d", FORECAST_ORIGINS))
    told = r.store.snapshot("return_forecasts", args, lambda: forecast.forecasts(rows, fits, FORECAST_INPUTS))
    return fits.join(forecast.forecast_scores(told, "fwd_ret_1d"), "year").select(
        "year", "n_train", "n_test", "intercept", *[f"b_{c}" for c in FORECAST_INPUTS], "test_corr", "test_r2"
    )


def strategy_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's strategy, chosen by the ratio of earlier years alone, and what it then earned."""
    r = Research(spark, data_dir)
    daily, specs = grid_returns(r)
    return bt.walk_forward(daily, specs, r.benchmark_daily())


def request_quotes_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest price of every requested ticker that was known, and at most a week old, when the request came in."""
    r = Research(spark, data_dir)
    return price_requests.quotes_as_known(r.requests(), r.bars(), r.universe())
