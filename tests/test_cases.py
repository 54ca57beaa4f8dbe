"""Hand-worked cases: returns, benchmark, indicator, backtest, bins and statistics.

Prices, returns and expected values are small examples worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.functions.columns import fixed_bins, threshold_signal
from panelkit.operators import backtest as bt
from panelkit.operators import indicators, panel, performance, returns, study

D = dt.date

# Three tickers across a year end: BBB has a gap, CCC lists late and stops.
G1 = [
    (D(2023, 12, 27), 100.0, 50.0, None),
    (D(2023, 12, 28), 110.0, 50.0, None),
    (D(2023, 12, 29), 99.0, None, 20.0),
    (D(2024, 1, 2), 99.0, 60.0, 25.0),
    (D(2024, 1, 3), 118.8, 45.0, None),
    (D(2024, 1, 4), 59.4, 54.0, None),
]


def long_prices(spark, rows=G1, names=("AAA", "BBB", "CCC")):
    data = [
        (name, day, value)
        for day, *values in rows
        for name, value in zip(names, values)
        if value is not None
    ]
    return spark.createDataFrame(data, "ticker string, date date, close double")


def dense_of(prices, leading=False, min_obs=0):
    calendar = panel.calendar_index(prices)
    return panel.align_to_calendar(prices, calendar, leading=leading, min_obs=min_obs)


def rows_by_key(df, *cols):
    return {(r.ticker, r.date): tuple(getattr(r, c) for c in cols) for r in df.collect()}


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


def test_returns_fill_forward_over_gaps(spark):
    feats = returns.return_features(dense_of(long_prices(spark)), (1,))
    got = rows_by_key(feats, "ret_1d", "fwd_ret_1d")
    expected = {
        ("AAA", D(2023, 12, 28)): (0.1, -0.1),
        ("BBB", D(2023, 12, 28)): (0.0, 0.0),
        ("AAA", D(2023, 12, 29)): (-0.1, 0.0),
        ("BBB", D(2023, 12, 29)): (0.0, 0.2),
        ("AAA", D(2024, 1, 2)): (0.0, 0.2),
        ("BBB", D(2024, 1, 2)): (0.2, -0.25),
        ("CCC", D(2024, 1, 2)): (0.25, 0.0),
        ("AAA", D(2024, 1, 3)): (0.2, -0.5),
        ("BBB", D(2024, 1, 3)): (-0.25, 0.2),
        ("CCC", D(2024, 1, 3)): (0.0, 0.0),
    }
    assert set(got) == set(expected)
    for key, (r, f) in expected.items():
        assert close(got[key][0], r) and close(got[key][1], f), key


def test_returns_without_fill_need_three_prices(spark):
    feats = returns.return_features(dense_of(long_prices(spark)), (1,), fill=False)
    keys = set(rows_by_key(feats))
    assert keys == {("AAA", d) for d in (D(2023, 12, 28), D(2023, 12, 29), D(2024, 1, 2), D(2024, 1, 3))} | {
        ("BBB", D(2024, 1, 3))
    }


def test_empty_lookbacks_keep_every_panel_row(spark):
    feats = returns.return_features(dense_of(long_prices(spark), leading=True), ())
    rows = feats.collect()
    assert len(rows) == 18
    assert sum(1 for r in rows if r.fwd_ret_1d is None) == 5


def test_two_lookbacks_keep_seven_rows(spark):
    feats = returns.return_features(dense_of(long_prices(spark)), (1, 2))
    assert feats.count() == 7


def test_repeated_or_non_positive_lookbacks_are_rejected(spark):
    dense = dense_of(long_prices(spark))
    for bad in ((1, 1), (0,), (-2,)):
        with pytest.raises(ValueError):
            returns.return_features(dense, bad)


def test_zero_price_gives_null_returns(spark):
    prices = spark.createDataFrame(
        [("Z", D(2024, 1, i + 1), p) for i, p in enumerate([10.0, 0.0, 5.0])],
        "ticker string, date date, close double",
    )
    dense = dense_of(prices)
    w_rows = returns.return_features(dense, ()).collect()
    trailing = returns.trailing_returns(dense, 1).collect()
    assert [r.ret_1d for r in trailing] == [-1.0]
    assert [r.fwd_ret_1d for r in sorted(w_rows, key=lambda r: r.date)] == [-1.0, None, None]


def benchmark_daily(spark):
    feats = returns.return_features(dense_of(long_prices(spark)), (1,))
    daily = performance.equal_weight_returns(feats)
    return feats, daily.select(F.lit("benchmark").alias("series"), "date", "ret")


def test_benchmark_growth_years_and_metrics(spark):
    _, daily = benchmark_daily(spark)
    curve = {r.date: r.growth for r in performance.growth_curve(daily).collect()}
    assert close(curve[D(2023, 12, 28)], 0.95)
    assert close(curve[D(2023, 12, 29)], 1.045)
    assert close(curve[D(2024, 1, 2)], 1.027583)
    assert close(curve[D(2024, 1, 3)], 0.924825)
    years = {r.year: r.return_pct for r in performance.calendar_returns(daily).collect()}
    assert close(years[2023], 4.5) and close(years[2024], -11.5)
    m = performance.series_metrics(daily).first()
    assert close(m.cagr_pct, -99.954561)
    assert close(m.cagr_full_pct, -99.272635)
    assert close(m.sharpe, -3.113247)


def test_yearly_returns_compound_to_final_growth(spark):
    _, daily = benchmark_daily(spark)
    years = [r.return_pct for r in performance.calendar_returns(daily).collect()]
    final = performance.series_metrics(daily).first().final_growth
    assert close(math.prod(1 + y / 100 for y in years), final, 1e-12)


def test_one_day_series_has_no_rate_or_ratio(spark):
    daily = spark.createDataFrame([("s", D(2024, 1, 2), 0.01)], "series string, date date, ret double")
    m = performance.series_metrics(daily).first()
    assert m.cagr_pct is None and m.sharpe is None and m.n_days == 1


def test_observation_counts_and_density_filter(spark):
    prices = long_prices(spark)
    counts = {r.ticker: r.n_obs for r in panel.observation_counts(prices).collect()}
    assert counts == {"AAA": 6, "BBB": 5, "CCC": 2}
    kept = {r.ticker for r in panel.dense_tickers(prices, 5).collect()}
    assert kept == {"AAA", "BBB"}


def test_density_filter_keeps_dates_of_dropped_tickers(spark):
    days = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(101)]
    rows = [("KEEP", d, 1.0 + i) for i, d in enumerate(days[:100])]
    rows += [("DROP", d, 1.0) for d in days[:98]] + [("DROP", days[100], 2.0)]
    prices = spark.createDataFrame(rows, "ticker string, date date, close double")
    dense = dense_of(prices, leading=True, min_obs=100)
    assert {r.ticker for r in dense.select("ticker").distinct().collect()} == {"KEEP"}
    assert dense.filter(F.col("date") == days[100]).count() == 1


def test_date_range_is_half_open(spark):
    prices = long_prices(spark)
    kept = panel.date_range(prices, "2023-12-28", "2024-01-03").select("date").distinct().collect()
    assert {r.date for r in kept} == {D(2023, 12, 28), D(2023, 12, 29), D(2024, 1, 2)}


# Returns worked by hand for a window of 2.
G2_RETURNS = [0.02, -0.01, 0.0, 0.04, -0.03, 0.0, -0.09, 0.01, -0.15]
G2_GAIN = [None, None, None, 0.03, 0.03, 0.03, 0.03, 0.025, 0.025]
G2_LOSS = [None, None, None, None, -0.02, -0.02, -0.06, -0.06, -0.12]
G2_RSI = [None, None, None, None, 60.0, 60.0, 33.333333, 29.411765, 17.241379]


def test_signed_means_and_indicator_window_two(spark):
    data = [("T", D(2024, 1, 1) + dt.timedelta(days=i), r) for i, r in enumerate(G2_RETURNS)]
    feats = spark.createDataFrame(data, "ticker string, date date, ret_1d double")
    means = indicators.signed_rolling_means(feats, [2]).orderBy("date").collect()
    for row, g, loss in zip(means, G2_GAIN, G2_LOSS):
        assert close(row.gain_2, g) and close(row.loss_2, loss), row
    table = indicators.add_rsi(feats, [2]).withColumn("position", threshold_signal("rsi", 30.0))
    rows = table.orderBy("date").collect()
    for row, expected in zip(rows, G2_RSI):
        assert close(row.rsi, expected), row
    assert [r.position for r in rows] == [0, 0, 0, 0, 0, 0, 0, 1, 1]


def test_indicator_never_changes_earlier_rows(spark):
    data = [("T", D(2024, 1, 1) + dt.timedelta(days=i), r) for i, r in enumerate(G2_RETURNS)]
    full = spark.createDataFrame(data, "ticker string, date date, ret_1d double")
    part = spark.createDataFrame(data[:6], "ticker string, date date, ret_1d double")
    a = {r.date: r.rsi for r in indicators.add_rsi(full, [2]).collect()}
    b = {r.date: r.rsi for r in indicators.add_rsi(part, [2]).collect()}
    assert all(close(a[d], b[d], 0) for d in b)


def test_backtest_of_a_falling_day_rule(spark):
    feats, _ = benchmark_daily(spark)
    daily = bt.daily_series(feats, {"dip": threshold_signal("ret_1d", 0.0), "never": F.lit(0)})
    out = bt.backtest(daily)
    rets = {(r.series, r.date): r.ret for r in daily.collect()}
    assert [round(rets[("dip", d)], 6) for d in sorted(d for s, d in rets if s == "dip")] == [0, 0, 0, 0.066667]
    metrics = {r.series: r for r in out["metrics"].collect()}
    assert close(metrics["dip"].final_growth, 1.066667)
    assert close(metrics["dip"].sharpe, 7.937254)
    years = {(r.series, r.year): r.return_pct for r in out["yearly"].collect()}
    assert close(years[("dip", 2023)], 0.0) and close(years[("dip", 2024)], 6.666667)
    never = metrics["never"]
    assert never.final_growth == 1.0 and never.cagr_pct == 0.0 and never.sharpe is None


def test_always_long_equals_the_benchmark(spark):
    feats, _ = benchmark_daily(spark)
    daily = bt.daily_series(feats, {"long": F.lit(1)})
    m = {r.series: r for r in performance.series_metrics(daily).collect()}
    assert close(m["long"].final_growth, m["benchmark"].final_growth, 1e-12)


def test_band_and_signal_boundaries(spark):
    values = [None, -1.0, 0.0, 29.9, 30.0, 30.1, 70.0, 70.1, 100.0, 101.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, rsi double")
    rows = df.select("i", fixed_bins("rsi").alias("b"), threshold_signal("rsi", 30.0).alias("p")).orderBy("i")
    got = rows.collect()
    assert [r.b for r in got] == [None, None, 0, 0, 0, 1, 1, 2, 2, None]
    assert [r.p for r in got] == [0, 1, 1, 1, 0, 0, 0, 0, 0, 0]


def test_histogram_bins_and_empty_bins(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 1.0, 1.0, 4.0, None]], "x double")
    hist = study.histogram(df, "x", 4).orderBy("bin").collect()
    assert [r.n for r in hist] == [1, 2, 0, 1]
    assert hist[0].lower == 0.0 and hist[-1].upper == 4.0


def test_histogram_of_a_constant_is_widened(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    hist = study.histogram(df, "x", 50).orderBy("bin").collect()
    assert len(hist) == 50 and sum(r.n for r in hist) == 2
    assert hist[0].lower == 4.5 and hist[-1].upper == 5.5


def test_describe_uses_interpolated_quartiles(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "x double")
    d = study.describe(df, ["x"]).first()
    assert (d.n, d.mean, d.min, d.max) == (4, 2.5, 1.0, 4.0)
    assert close(d.std, 1.290994) and (d.p25, d.p50, d.p75) == (1.75, 2.5, 3.25)


def test_quantiles_are_exact_for_ties_nulls_and_rough_cuts(spark):
    rng = np.random.default_rng(3)
    many = rng.normal(size=5000)
    ties = np.round(many)
    rows = [(float(a), float(b) if i % 3 else None, None) for i, (a, b) in enumerate(zip(many, ties))]
    df = spark.createDataFrame(rows, "many double, ties double, none double").repartition(7)
    shares = {"low": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "high": 1.0}
    kept = ties[np.arange(len(ties)) % 3 > 0]
    for accuracy in (10_000, 20):
        got = {r["column"]: r for r in study.quantiles(df, ["many", "ties", "none"], shares, accuracy).collect()}
        assert set(got) == {"many", "ties"}
        for column, values in (("many", many), ("ties", kept)):
            assert np.allclose([got[column][k] for k in shares], np.quantile(values, list(shares.values())))


def test_describe_of_no_rows_counts_zero(spark):
    d = study.describe(spark.createDataFrame([], "x double"), ["x"]).first()
    assert d.n == 0 and d.p50 is None and d.max is None


def test_correlation_skips_incomplete_pairs_and_constants(spark):
    df = spark.createDataFrame([(1.0, 1.0, 7.0), (2.0, 2.0, 7.0), (3.0, 3.0, 7.0), (None, 9.0, 7.0)], "x double, y double, c double")
    m = {(r.col_a, r.col_b): r.corr for r in study.correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert close(m[("x", "y")], 1.0) and close(m[("y", "x")], 1.0)
    assert m[("x", "c")] is None and m[("c", "c")] is None


def test_regression_recovers_a_line(spark):
    df = spark.createDataFrame([(float(x), 2.0 * x + 1.0) for x in range(10)], "x double, y double")
    r = study.regression(df, "x", "y").first()
    assert r.n == 10 and close(r.slope, 2.0) and close(r.intercept, 1.0) and close(r.r2, 1.0)


def test_threshold_entries_mark_first_days_below(spark):
    vals = [None, 25.0, 20.0, 35.0, 10.0, 30.0, 29.0]
    df = spark.createDataFrame(
        [("T", D(2024, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(vals)],
        "ticker string, date date, rsi double",
    )
    entries = [r.date.day for r in study.threshold_entries(df, "rsi", 30.0).orderBy("date").collect()]
    assert entries == [2, 5, 7]


def test_wide_round_trip_keeps_nulls_and_dotted_names(spark):
    prices = long_prices(spark, names=("AAA", "BRK.B", "C.X"))
    dense = dense_of(prices, leading=True).select("ticker", "date", "close")
    wide = panel.long_to_wide(dense, ["AAA", "BRK.B", "C.X"])
    back = panel.wide_to_long(wide)
    a = sorted((r.ticker, r.date, r.close) for r in dense.collect())
    b = sorted((r.ticker, r.date, r.close) for r in back.collect())
    assert a == b


def test_max_drawdown_by_hand(spark):
    # "up": 1.0, 1.2, 0.9, 1.2, 0.9, 1.5 -> deepest fall 0.9 / 1.2 - 1 = -25%,
    # reached twice; the earliest trough counts, with the peak just before it.
    # "flat": never falls. "one": a single row.
    rows = [
        ("up", D(2024, 1, 1), 1.0),
        ("up", D(2024, 1, 2), 1.2),
        ("up", D(2024, 1, 3), 0.9),
        ("up", D(2024, 1, 4), 1.2),
        ("up", D(2024, 1, 5), 0.9),
        ("up", D(2024, 1, 6), 1.5),
        ("flat", D(2024, 1, 1), 1.0),
        ("flat", D(2024, 1, 2), 1.0),
        ("flat", D(2024, 1, 3), 1.1),
        ("one", D(2024, 1, 1), 0.8),
    ]
    curve = spark.createDataFrame(rows, "series string, date date, growth double")
    got = {r.series: r for r in performance.max_drawdowns(curve).collect()}
    assert got["up"].n_days == 6
    assert close(got["up"].max_drawdown_pct, -25.0)
    assert got["up"].trough_date == D(2024, 1, 3)
    assert got["up"].peak_date == D(2024, 1, 2)
    assert got["flat"].max_drawdown_pct == 0.0
    assert got["flat"].trough_date == D(2024, 1, 1)
    assert got["flat"].peak_date == D(2024, 1, 1)
    assert close(got["one"].max_drawdown_pct, -20.0) and got["one"].n_days == 1  # below the starting value of 1


def test_position_turnover_by_hand(spark):
    # AAA: held on its first row (an entry), flat, held again across the year
    # end, then flat. BBB: never held.
    rows = [
        ("AAA", D(2023, 12, 28), 1),
        ("AAA", D(2023, 12, 29), 0),
        ("AAA", D(2023, 12, 30), 1),
        ("AAA", D(2024, 1, 2), 1),
        ("AAA", D(2024, 1, 3), 0),
        ("BBB", D(2023, 12, 29), 0),
        ("BBB", D(2024, 1, 2), 0),
    ]
    positions = spark.createDataFrame(rows, "ticker string, date date, position int")
    got = {r.year: r for r in bt.position_turnover(positions).collect()}
    assert (got[2023].n_rows, got[2023].n_held, got[2023].n_entries, got[2023].n_exits) == (4, 2, 2, 1)
    assert close(got[2023].turnover, 3 / 4)
    assert (got[2024].n_rows, got[2024].n_held, got[2024].n_entries, got[2024].n_exits) == (3, 1, 0, 1)
    assert close(got[2024].turnover, 1 / 3)
