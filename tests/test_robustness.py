"""Jobs that free results from hindsight, against plain recomputation."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from panelkit.operators import backtest, forecast, vintages
from panelkit.operators.asof import asof_join
from panelkit.plans import research, robustness
from panelkit.sources import bars, members

BARS = "ticker string, trade_date date, field string, value double, batch_id bigint, received_at timestamp_ntz"
DAYS = [dt.date(2023, 1, 2) + dt.timedelta(days=i) for i in range(420) if i % 7 < 5]


def made_up_deliveries(tickers: str, days: list[dt.date], seed: int) -> list[tuple]:
    """Closes that arrive the same evening or weeks late, some corrected, withdrawn, zero or sent twice."""
    rng, rows, batch = random.Random(seed), [], 0
    for ticker in tickers:
        price = 50.0
        for day in days:
            price *= 1 + rng.choice([-0.03, -0.01, 0.0, 0.01, 0.02])
            if rng.random() < 0.1:
                continue
            late = rng.choice([0] * 8 + [1, 30])
            for value in [price, *([rng.choice([price * 1.1, None, 0.0, float("nan")])] if rng.random() < 0.15 else [])]:
                batch += 1
                row = (ticker, day, "Close", value, batch, dt.datetime.combine(day, dt.time(20)) + dt.timedelta(days=late))
                rows += [row] * rng.choice([1, 1, 2])
                late += rng.randrange(20)
    return rows


def plain_known_indicator(rows: pd.DataFrame, calendar: list[dt.date], counted: set, day: dt.date, window: int) -> float | None:
    seen = rows[rows.received_at < pd.Timestamp(day) + pd.Timedelta(days=1)].sort_values(["received_at", "batch_id"])
    closes = seen.groupby("trade_date").value.apply(lambda v: v.iloc[-1])
    known = closes.reindex([d for d in calendar if d <= day]).astype(float).ffill()
    change = (known / known.shift(1).replace(0.0, np.nan) - 1)[[d in counted for d in known.index]]
    up, down = change[change > 0].tail(window), change[change < 0].tail(window)
    if min(len(up), len(down)) < window:
        return None
    return 100 - 100 / (1 + up.mean() / abs(down.mean()))


def test_known_indicator_equals_a_recomputation_for_each_day(spark):
    days = DAYS[:70]
    rows = made_up_deliveries("ABC", days, 1)
    calendar = [d for i, d in enumerate(days) if i % 11]  # prices on other dates must not count
    counted = [(t, d) for t in "ABC" for i, d in enumerate(calendar) if (i + ord(t)) % 9]
    features = spark.createDataFrame(counted, "ticker string, date date")
    positions = spark.createDataFrame(list(enumerate(calendar)), "cal_idx int, date date")
    versions = bars.values_by_arrival(spark.createDataFrame(rows, BARS))
    got = {(r.ticker, r.date): r.known_rsi for r in vintages.known_indicator(versions, positions, features, 3).collect()}
    frame = pd.DataFrame(rows, columns=["ticker", "trade_date", "field", "value", "batch_id", "received_at"])
    want = {
        (t, d): plain_known_indicator(frame[frame.ticker == t], calendar, {x for s, x in counted if s == t}, d, 3) for t, d in counted
    }
    assert got.keys() == want.keys() and sum(v is not None for v in want.values()) > 100
    assert all(got[k] == (None if v is None else pytest.approx(v)) for k, v in want.items())


def test_signals_equal_todays_where_nothing_came_late(spark, tmp_path):
    rows = [r[:5] + (dt.datetime.combine(r[1], dt.time(20)),) for r in made_up_deliveries("ABC", DAYS, 2)]
    last = {(r[0], r[1]): r for r in rows}
    write_tables(spark, tmp_path, list(last.values()), [("L", dt.date(2023, 1, 1), "ABC")])
    out = robustness.signals_as_known(spark, str(tmp_path)).toPandas()
    assert out.rsi.notna().sum() > 100 and np.allclose(out.known_rsi, out.rsi, equal_nan=True)
    assert (out.position == (out.rsi < 30)).all() and (out.known_position == out.position).all()


def write_tables(spark, folder, rows: list[tuple], fetches: list[tuple]) -> None:
    """Store bars, and a made-up member page for each ``(list, day, tickers)``."""
    spark.createDataFrame(rows, BARS).write.parquet(f"{folder}/bars.parquet")
    pages = [
        (i, url, dt.datetime.combine(day, dt.time(9)), "<table><tr><th>Symbol</th></tr>" + "".join(f"<tr><td>{t}</td></tr>" for t in tickers) + "</table>")
        for i, (url, day, tickers) in enumerate(fetches)
    ]
    spark.createDataFrame(pages, "page_id bigint, url string, fetched_at timestamp_ntz, html string").write.parquet(f"{folder}/member_pages.parquet")


def test_members_leave_and_return(spark, tmp_path):
    fetches = [("L", DAYS[40], "AB"), ("L", DAYS[100], "B"), ("L", DAYS[160], "ABC"), ("L", DAYS[160], ["A", "C", "X.B"]), ("M", DAYS[120], "B"), ("M", DAYS[200], "BD")]
    write_tables(spark, tmp_path, made_up_deliveries("ABCDZ", DAYS, 3), fetches)
    got = robustness.survivorship_bias_report(spark, str(tmp_path)).toPandas().sort_values("date")
    r = research.Research(spark, str(tmp_path))
    universe = spark.createDataFrame([(t,) for t in "ABCD"], "ticker string")
    panel = r.build_universe_panel(research.UNIVERSE_START, research.UNIVERSE_END, research.MIN_OBS, universe=universe)
    rows = robustness.returns.return_features(panel).toPandas()
    want, growth = [], [1.0, 1.0]
    for day, group in rows.groupby("date"):
        then = set()
        for url in "LM":
            earlier = [(d, i, t) for i, (u, d, t) in enumerate(fetches) if u == url and d <= day]
            then |= set(max(earlier)[2]) if earlier else set()
        means = [group[group.ticker.isin(m)].fwd_ret_1d for m in (then, set("ACBD"))]
        if len(means[0]) and len(means[1]):
            growth = [g * (1 + m.mean()) for g, m in zip(growth, means)]
            want.append([day, *map(len, means), *[m.mean() for m in means], *growth])
    assert len(want) > 150 and {w[1] for w in want} >= {1, 2, 3}
    assert got.date.tolist() == [w[0] for w in want] and np.allclose(got.iloc[:, 1:].astype(float), [w[1:] for w in want])
    periods = {r.ticker: r.periods for r in members.membership_periods(r.pages()).collect()}
    assert "X.B" not in periods and len(periods["A"]) == 3


def test_forecasts_equal_least_squares_on_earlier_years(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = robustness.return_forecast_walk_forward(spark, folder).toPandas().sort_values("year")
    r = research.Research(spark, folder)
    rows = r.features((1, 2)).toPandas().merge(r.rsi.toPandas()[["ticker", "date", "rsi"]].dropna(), on=["ticker", "date"])
    years = pd.to_datetime(rows.date).dt.year
    assert got.year.tolist() == sorted(set(years))[1:]
    for row in got.itertuples():
        train, test = rows[years < row.year], rows[years == row.year]
        fit, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(train)), train[["ret_1d", "ret_2d", "rsi"]]]), train.fwd_ret_1d, rcond=None)
        told = fit[0] + test[["ret_1d", "ret_2d", "rsi"]] @ fit[1:]
        r2 = 1 - ((test.fwd_ret_1d - told) ** 2).sum() / ((test.fwd_ret_1d - train.fwd_ret_1d.mean()) ** 2).sum()
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert np.allclose([row.intercept, row.b_ret_1d, row.b_ret_2d, row.b_rsi], fit, rtol=1e-7, atol=1e-12)
        assert np.allclose([row.test_corr, row.test_r2], [np.corrcoef(told, test.fwd_ret_1d)[0, 1], r2], atol=1e-8)


def test_undetermined_fits_have_no_coefficients(spark):
    rows = [(dt.date(2020 + y, 1, 1 + i), 0.1 * i, 0.2 * i + (y > 1) * i * i, 7.0 * i) for y in range(4) for i in range(6)]
    df = spark.createDataFrame(rows, "date date, a double, b double, y double")
    fits = forecast.yearly_fits(df, ["a", "b"], "y", [0.0, 0.0])
    assert {r.year: r.b_a is None for r in fits.collect()} == {2021: True, 2022: True, 2023: False}
    scores = {r.year: r for r in forecast.forecast_scores(forecast.forecasts(df, fits, ["a", "b"]), "y").collect()}
    assert scores[2021].n_test == 6 and scores[2021].test_corr is None and scores[2021].test_r2 is None and scores[2023].test_r2 == pytest.approx(1)


def test_strategies_are_chosen_by_earlier_years_only(spark):
    rng = random.Random(5)
    days = [dt.date(y, m, d) for y in range(2019, 2023) for m in range(1, 13) for d in (3, 17)]
    daily = {(s, d): rng.gauss(0.001, 0.02) for s in (1, 2, 3) for d in days}
    daily |= {(4, d): daily[2, d] for d in days} | {(5, d): 0.0 for d in days}
    specs = spark.createDataFrame([(i, f"s{i}") for i in range(1, 6)], "strategy_id bigint, name string")

    def run(returns: dict) -> dict:
        df = spark.createDataFrame([(s, d, x) for (s, d), x in returns.items()], "strategy_id bigint, date date, ret double")
        market = spark.createDataFrame([(d, 0.01) for d in days], "date date, ret double")
        return {r.year: r for r in backtest.walk_forward(df, specs, market).collect()}

    got = run(daily)
    assert sorted(got) == [2020, 2021, 2022]
    for year, row in got.items():
        past = {s: np.array([x for (t, d), x in daily.items() if t == s and d.year < year]) for s in range(1, 5)}
        ratio = {s: x.mean() / x.std(ddof=1) * 252**0.5 for s, x in past.items()}
        best = max(ratio, key=lambda s: (round(ratio[s], 9), -s))
        own = np.prod([1 + x for (s, d), x in daily.items() if s == best and d.year == year])
        assert (row.strategy_id, row["name"]) == (best, f"s{best}") and row.train_sharpe == pytest.approx(ratio[best])
        assert row.return_pct == pytest.approx(100 * (own - 1)) and row.benchmark_pct == pytest.approx(100 * (1.01**24 - 1))
    changed = run({(s, d): x + (s == 3 and d.year >= 2021) for (s, d), x in daily.items()})
    assert all(changed[y].strategy_id == got[y].strategy_id for y in (2020, 2021)) and changed[2022].strategy_id == 3
    flat = run({k: 0.0 for k in daily})
    assert all((r.strategy_id, r["name"], r.train_sharpe, r.return_pct) == (None, None, None, 0.0) for r in flat.values())


def test_asof_join_takes_the_latest_row_in_reach(spark):
    def at(hour: int) -> dt.datetime:
        return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)

    left = spark.createDataFrame([(1, "a", at(5)), (2, "a", at(9)), (3, "b", at(5)), (4, None, at(5)), (5, "a", None), (6, "a", at(0)), (7, "a", at(30))], "id int, k string, t timestamp_ntz")
    rows = [("a", at(1), 1.0), ("a", at(5), 2.0), ("a", at(5), 3.0), ("a", at(8), None), ("c", at(1), 4.0), (None, at(1), 5.0), ("a", None, 6.0), ("a", at(20), 7.0)]
    right = spark.createDataFrame(rows, "k string, at timestamp_ntz, v double")
    got = {r.id: r.v for r in asof_join(left, right, ["k"], "t", "at", ["v"]).collect()}
    assert got == {1: 3.0, 2: None, 3: None, 4: None, 5: None, 6: None, 7: 7.0}
    near = {r.id: r.v for r in asof_join(left, right, ["k"], "t", "at", ["v"], tolerance="9 hours").collect()}
    assert near == got | {7: None}
