"""Steps whose cost must follow the size of the tables, on rows made here."""

from __future__ import annotations

import datetime as dt

from panelkit.operators import panel
from panelkit.plans import research
from panelkit.sources import bars, csv_panel, feed
from panelkit.sources.store import Store

DAY = dt.date(2024, 1, 1)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def prices(spark, tickers: int, days: int):
    rows = [(f"T{t}", DAY + dt.timedelta(d), float(10 * t + d)) for t in range(tickers) for d in range(days)]
    return spark.createDataFrame(rows, "ticker string, date date, close double")


def deliveries(spark):
    at = dt.datetime(2024, 1, 2)
    rows = [(f"T{i}", DAY, "Close", float(i), 1, at) for i in range(20)]
    rows += [rows[0], ("T0", DAY, "Close", 7.0, 2, at), ("T1", DAY, "Close", float("nan"), 0, at + dt.timedelta(hours=1))]
    return spark.createDataFrame(rows, "ticker string, trade_date date, field string, value double, batch_id bigint, received_at timestamp_ntz")


def test_coverage_counts_gaps_in_one_pass(spark):
    closes = [None, 1.0, None, None, 2.0, 3.0, None]
    rows = [("A", DAY + dt.timedelta(i), c) for i, c in enumerate(closes)] + [("B", DAY, None)]
    got = panel.panel_coverage(spark.createDataFrame(rows, "ticker string, date date, close double"))
    assert "unboundedfollowing" not in plan(got)
    assert [tuple(r) for r in got.collect()] == [("A", DAY + dt.timedelta(1), DAY + dt.timedelta(5), 3, 2, False)]


def test_cells_are_resolved_without_a_table_of_groups(spark):
    cells = bars.resolve_cells(deliveries(spark))
    assert "HashAggregate" not in plan(cells)
    got = {r.ticker: (r.value, r.batch_id, r.n_deliveries) for r in cells.collect()}
    assert len(got) == 20 and got["T0"] == (7.0, 2, 2) and got["T1"] == (None, 0, 2) and got["T2"] == (2.0, 1, 1)


def test_a_large_feed_is_resolved_by_more_tasks(spark, tmp_path, monkeypatch):
    deliveries(spark).write.parquet(f"{tmp_path}/bars")
    monkeypatch.setattr(feed, "TASK_ROWS", 1, raising=False)
    cells = feed.CellFeed(Store(spark, f"{tmp_path}/store"), f"{tmp_path}/bars").current()
    assert cells.count() == 20
    assert len({f.rsplit("/", 1)[-1].split("-")[1] for f in cells.inputFiles()}) > 8


def test_stored_cells_are_well_compressed(spark, tmp_path):
    deliveries(spark).write.parquet(f"{tmp_path}/bars")
    cells = feed.CellFeed(Store(spark, f"{tmp_path}/store"), f"{tmp_path}/bars").current()
    assert all(f.endswith(".zstd.parquet") for f in cells.inputFiles())


def test_momentum_deals_rows_by_date_once(spark):
    rows = [(f"T{t}", DAY, float(t), float(t), float(-t)) for t in range(5)] + [("T0", DAY + dt.timedelta(1), 1.0, 1.0, 1.0)]
    feats = spark.createDataFrame(rows, "ticker string, date date, fwd_ret_1d double, ret_1d double, ret_2d double")
    got = research.momentum_returns(feats, (1, 2), 2)
    assert plan(got).count("Exchange") == 1
    assert {tuple(r) for r in got.collect()} == {(1, 1, DAY, 1.0), (1, 2, DAY, 3.5), (2, 1, DAY, 3.0), (2, 2, DAY, 0.5)}


def test_wide_files_hold_fewer_dates_the_more_tickers_there_are(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_panel, "FILE_CELLS", 4, raising=False)
    csv_panel.write_wide_csv(prices(spark, 2, 6), f"{tmp_path}/wide", ["T0", "T1"])
    files = sorted(tmp_path.glob("wide/part-*"))
    assert [len(f.read_text().splitlines()) for f in files] == [3, 3, 3]


def test_pivot_holds_wide_rows_of_its_own_dates_alone(spark):
    wide = panel.long_to_wide(prices(spark, 3, 4), ["T0", "T1", "T2"])
    assert plan(wide).count("Exchange") == 1
    assert {tuple(r) for r in wide.collect()} == {(DAY + dt.timedelta(d), float(d), 10.0 + d, 20.0 + d) for d in range(4)}
