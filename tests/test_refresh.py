"""Incremental indicator tables against full builds, whatever the order and grouping of deliveries."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from panelkit.operators import indicators, panel, returns
from panelkit.operators.indicator_pieces import PIECE_DAYS, renewed_pieces
from panelkit.sources import bars
from panelkit.sources.feed import CellFeed
from panelkit.sources.store import ChangeTable
from panelkit.streaming.indicators import IndicatorRefresh, IndicatorStream
from panelkit.plans import research
from tests.test_robustness import BARS, DAYS, made_up_deliveries, write_tables

SETTINGS = {"start": "2023-01-05", "end": "2024-02-10", "min_obs": 60, "window": 3}


def full_build(rows, universe) -> dict:
    prices = panel.date_range(bars.current_closes(rows), SETTINGS["start"], SETTINGS["end"])
    prices = panel.restrict_tickers(prices, universe)
    dense = panel.align_to_calendar(prices, panel.calendar_index(prices), min_obs=SETTINGS["min_obs"])
    return by_day(indicators.add_rsi(returns.return_features(dense, (1,)), [SETTINGS["window"]]))


def by_day(table) -> dict:
    return {(r.ticker, r.date): (r.ret_1d, r.fwd_ret_1d, r.rsi) for r in table.collect()}


def same(got: dict, want: dict) -> bool:
    return got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], abs=1e-12) for k in want)


@pytest.fixture(scope="module")
def feed():
    """Deliveries of five tickers, one too short, in order of arrival."""
    rows = made_up_deliveries("ABCD", DAYS, 8) + made_up_deliveries("E", DAYS[:40], 9)
    return sorted(rows, key=lambda r: (r[5], r[4]))


def test_runs_in_any_grouping_give_the_full_table(spark, tmp_path, feed):
    universe = spark.createDataFrame([(t,) for t in "ABCE"], "ticker string")
    refresh = IndicatorRefresh(spark, f"{tmp_path}/table", universe, **SETTINGS)
    late = [r for r in feed if r[1] < DAYS[30] and r[5].date() > DAYS[35]][-3:]
    runs = [feed[:500], feed[500:501], [r for r in feed[501:] if r not in late], late, feed[300:350], [("A", DAYS[5], "Open", 1.0, 1, dt.datetime(2025, 1, 1))]]
    for i, run in enumerate(runs):
        assert refresh.apply(spark.createDataFrame(run, BARS), f"run {i}")
    assert not refresh.apply(spark.createDataFrame(feed, BARS), "run 0")
    assert same(by_day(refresh.current()), full_build(spark.createDataFrame(feed, BARS), universe))
    more = spark.createDataFrame([(t,) for t in "BD"], "ticker string")
    assert same(by_day(IndicatorRefresh(spark, f"{tmp_path}/table", more, **SETTINGS).current()), full_build(spark.createDataFrame(feed, BARS), more))
    again = refresh.pieces.versions()[4:]  # old deliveries and other fields change nothing
    assert [spark.read.parquet(path).count() for _, _, path in again] == [0, 0]


def test_a_stream_with_stops_gives_the_full_table(spark, tmp_path, feed):
    universe = spark.createDataFrame([(t,) for t in "ABCE"], "ticker string")
    stream = IndicatorStream(spark, f"{tmp_path}/table", universe, **SETTINGS)
    schema = spark.createDataFrame([], BARS).schema
    cuts = [0, 400, 1000, len(feed)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        spark.createDataFrame(feed[a:b], BARS).coalesce(1).write.parquet(f"{tmp_path}/landing/run{i}")
        if i != 1:
            stream.follow(f"{tmp_path}/landing", f"{tmp_path}/progress", schema)
    assert len(stream.pieces.applied()) == 3
    assert same(by_day(stream.current()), full_build(spark.createDataFrame(feed, BARS), universe))


def test_a_change_renews_pieces_only_until_the_course_is_the_same_again():
    rng = random.Random(2)
    days = range(PIECE_DAYS * 10)
    pieces = renewed_pieces([], {}.__getitem__, [(d, 10 + rng.random(), d, 1) for d in days], 5)
    assert sorted(pieces) == list(range(10))
    newest = renewed_pieces(pieces, pieces.__getitem__, [(PIECE_DAYS * 10, 3.0, 10**6, 1)], 5)
    assert list(newest) == [10]
    corrected = renewed_pieces(pieces, pieces.__getitem__, [(PIECE_DAYS * 4 + 5, 30.0, 10**6, 1)], 5)
    assert list(corrected) == [4]
    assert renewed_pieces(pieces, pieces.__getitem__, [(7, 99.0, 0, 0)], 5) == {}


def test_added_rows_replace_older_ones_and_merge(spark, tmp_path):
    table = ChangeTable(spark, f"{tmp_path}/changes", ["k"], merge_after=3)
    want = {}
    for run in range(9):
        rows = {run % 4: run, 10 + run: run}
        want |= rows
        table.commit(spark.createDataFrame(list(rows.items()), "k int, v int"), f"run {run}")
        assert {r.k: r.v for r in table.current().collect()} == want
    assert len(table._live()) <= 4 and {f"run {i}" for i in range(9)} <= table.applied()


def test_rolling_study_adds_new_days_and_replaces_corrected_ones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(research, "TRADING_DAYS", 40)
    rows = made_up_deliveries("ABCD", DAYS[:220], 12)
    cut = dt.datetime.combine(DAYS[200], dt.time(0))
    write_tables(spark, tmp_path, [r for r in rows if r[5] < cut and r[1] < DAYS[190]], [("L", DAYS[0], "ABCD")])
    correction = [("B", DAYS[205], "Close", 77.0, 10**6, dt.datetime(2025, 1, 1))]
    sizes, commits = [], []
    plain = ChangeTable.commit
    monkeypatch.setattr(ChangeTable, "commit", lambda table, df, run: ("date" in table.keys and commits.append((df.count(), run)), plain(table, df, run))[1])
    for more in ([], [r for r in rows if DAYS[190] <= r[1]], correction, []):
        if more:
            spark.createDataFrame(more, BARS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/bars.parquet")
            spark.catalog.refreshByPath(f"{tmp_path}/bars.parquet")
        got = research.rolling_rsi_study(spark, str(tmp_path)).toPandas().sort_values("date")
        feats = research.Research(spark, str(tmp_path)).rsi.toPandas().dropna(subset=["rsi"])
        dates = sorted(set(feats.date))
        assert got.date.tolist() == dates
        for i, row in enumerate(got.itertuples()):
            part = feats[feats.date.isin(dates[max(0, i - 39) : i + 1])]
            bands = [part[part.rsi <= 30], part[(part.rsi > 30) & (part.rsi <= 70)], part[part.rsi > 70]]
            want = [len(part), part.rsi.corr(part.fwd_ret_1d) if len(part) > 1 else None, *[b.fwd_ret_1d.mean() for b in bands]]
            assert np.allclose(np.array(row[2:], float), np.array(want, float), atol=1e-9, equal_nan=True), (i, row, want)
        sizes.append(len(dates))
    assert sizes[0] < sizes[1] == sizes[2] == sizes[3]
    added = [n for n, _ in commits]
    assert len(added) == 3 and added[0] == sizes[0] and added[1] <= 31 and added[2] <= 16
