"""What happens after the first run: new deliveries, restarts, unusual requests, rules and pages."""

from __future__ import annotations

import datetime as dt
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.operators import backtest, performance
from panelkit.plans import research
from panelkit.sources import csv_panel, members
from panelkit.streaming.closes import CloseUpsert, apply_landed_runs, stream_runs
from panelkit.streaming.indicators import IndicatorRefresh

TABLES = ("member_pages", "price_requests", "strategy_specs")
BARS = "ticker string, trade_date date, field string, value double, batch_id bigint, received_at timestamp_ntz"


def bar(ticker: str, day: int, value: float, batch: int = 10**9) -> tuple:
    """A made-up close delivered after everything else."""
    return ticker, dt.date(2024, 1, day), "Close", value, batch, dt.datetime(2030, 1, 1)


@pytest.fixture()
def folder(spark, data_root, tmp_path):
    """A copy of the small tables whose bars may grow."""
    for name in TABLES:
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/bars.parquet").write.parquet(f"{tmp_path}/bars.parquet")
    return str(tmp_path)


def test_stored_results_follow_new_deliveries(spark, folder):
    before = research.current_closes(spark, folder).count()
    assert "NEWT" not in {r.ticker for r in research.current_closes(spark, folder).select("ticker").distinct().collect()}
    spark.createDataFrame([bar("NEWT", 3, 5.0)], BARS).write.mode("append").parquet(f"{folder}/bars.parquet")
    assert research.current_closes(spark, folder).count() == before + 1


def test_requests_for_unknown_tickers_give_no_rows_and_break_nothing(spark, folder):
    first = sorted(map(tuple, research.price_request_histories(spark, folder).collect()), key=str)
    schema = spark.read.parquet(f"{folder}/price_requests.parquet").schema
    row = (10**6, ["NOSUCH"], "2024-01-01", "2024-02-01", dt.datetime(2025, 1, 1))
    both = spark.read.parquet(f"{folder}/price_requests.parquet").unionByName(spark.createDataFrame([row], schema))
    both.toPandas().astype({"requested_at": "datetime64[us]"}).to_parquet(f"{folder}/next.parquet")
    shutil.copy(f"{folder}/next.parquet", f"{folder}/price_requests.parquet")
    spark.catalog.refreshByPath(f"{folder}/price_requests.parquet")
    for _ in range(2):
        assert sorted(map(tuple, research.price_request_histories(spark, folder).collect()), key=str) == first


def test_grids_of_any_number_of_rules(spark, folder):
    ids = spark.range(600).select(
        F.col("id").alias("strategy_id"), F.lit("r").alias("name"), (F.col("id") % 2 + 2).cast("int").alias("rsi_window"),
        (F.col("id") / 6).alias("buy_below"), F.lit(dt.datetime(2025, 1, 1)).alias("created_at"),
    )
    ids.toPandas().astype({"created_at": "datetime64[us]"}).to_parquet(f"{folder}/strategy_specs.parquet")
    spark.catalog.refreshByPath(f"{folder}/strategy_specs.parquet")
    daily, _ = research.grid_returns(research.Research(spark, folder))
    assert daily.select("strategy_id").distinct().count() == 600


def test_a_rule_that_always_holds_is_the_benchmark(spark, folder):
    r = research.Research(spark, folder)
    rows = {x.series: x for x in research.backtest_rule(r, "always", lambda rsi: F.lit(1.0))["metrics"].collect()}
    assert rows["custom"].final_growth == pytest.approx(rows["benchmark"].final_growth)


def test_a_changed_rule_gives_new_results_under_its_old_name(spark, folder):
    r = research.Research(spark, folder)
    growth = [research.backtest_rule(r, "mine", lambda rsi, k=k: F.lit(k))["metrics"].where("series = 'custom'").first().final_growth for k in (0.0, 1.0, 0.0)]
    assert growth[0] == growth[2] == 1.0 != growth[1]


def test_fractional_and_short_positions_count_in_full(spark):
    df = spark.createDataFrame([(25.0,), (75.0,), (None,)], "rsi double")
    assert [r.position for r in backtest.custom_positions(df, lambda c: (50.0 - c) / 50.0).collect()] == [0.5, -0.5, 0.0]


def test_closes_survive_a_new_checkpoint_and_similar_run_names(spark, tmp_path):
    runs = {"2024-1-11": bar("A", 2, 1.0), "2024-11-1": bar("B", 2, 2.0)}
    for name, row in runs.items():
        spark.createDataFrame([row], BARS).write.parquet(f"{tmp_path}/landing/{name}")
    schema = spark.createDataFrame([], BARS).schema
    batch = CloseUpsert(spark, f"{tmp_path}/batch")
    assert apply_landed_runs(spark, f"{tmp_path}/landing", batch, schema) == 2
    assert apply_landed_runs(spark, f"{tmp_path}/landing", batch, schema) == 0
    stream = CloseUpsert(spark, f"{tmp_path}/stream")
    stream_runs(spark, f"{tmp_path}/landing", stream, f"{tmp_path}/first", schema)
    spark.createDataFrame([bar("C", 2, 3.0)], BARS).write.parquet(f"{tmp_path}/more/only")
    stream_runs(spark, f"{tmp_path}/more", stream, f"{tmp_path}/second", schema)
    assert {r.ticker for r in batch.current().collect()} == {"A", "B"}
    assert {r.ticker for r in stream.current().collect()} == {"A", "B", "C"}


def test_small_files_share_a_micro_batch(spark, tmp_path):
    rows = spark.createDataFrame([bar(f"T{i}", 2, float(i)) for i in range(12)], BARS)
    rows.repartition(6, "ticker").write.parquet(f"{tmp_path}/landing/only")
    stream = CloseUpsert(spark, f"{tmp_path}/stream")
    stream_runs(spark, f"{tmp_path}/landing", stream, f"{tmp_path}/progress", rows.schema, bytes_per_batch=1 << 30)
    assert len(stream.table.versions()) == 1
    assert {r.ticker: r.close for r in stream.current().collect()} == {f"T{i}": float(i) for i in range(12)}


def test_wide_files_hold_any_number_of_tickers(spark, tmp_path):
    days = [dt.date(2024, 1, d) for d in (2, 3, 4)]
    prices = spark.range(10_001).select(F.format_string("T%05d", "id").alias("ticker"), F.explode(F.lit(days)).alias("date"), (F.col("id") / 7).alias("close"))
    prices = prices.withColumn("close", F.when(F.crc32("ticker") % 5 != F.dayofmonth("date"), F.col("close")))
    csv_panel.write_wide_csv(prices, f"{tmp_path}/wide", [f"T{i:05d}" for i in range(10_001)], rows_per_file=2)
    back, quarantine = csv_panel.read_wide_csv(spark, f"{tmp_path}/wide")
    assert back.count() == 30_003 and quarantine.count() == 0
    assert back.exceptAll(prices).count() == prices.exceptAll(back).count() == 0


def test_every_bad_csv_line_is_quarantined(spark, tmp_path):
    bad = ["2024-01-03,oops,2", "2024-01-04,1", "someday,1,2", "2024-01-05,1,2,3"]
    (tmp_path / "wide.csv").write_text("\n".join(["Date,A,B.C", "2024-01-02,1.5,", *bad]) + "\n")
    good, quarantine = csv_panel.read_wide_csv(spark, str(tmp_path / "wide.csv"))
    assert good.count() == len(good.collect()) == 2
    assert {(r.ticker, r.close) for r in good.collect()} == {("A", 1.5), ("B.C", None)}
    assert {r.line for r in quarantine.collect()} == set(bad)


def test_drawdowns_start_from_one(spark):
    rows = [("a", dt.date(2024, 1, 1), -0.1), ("a", dt.date(2024, 1, 2), -0.1), ("b", dt.date(2024, 1, 1), -1.0), ("b", dt.date(2024, 1, 2), 0.5)]
    curve = performance.growth_curve(spark.createDataFrame(rows, "series string, date date, ret double"))
    got = {r.series: r.max_drawdown_pct for r in performance.max_drawdowns(curve).collect()}
    assert got == {"a": pytest.approx(-19.0), "b": pytest.approx(-100.0)}


def test_member_tables_with_a_title_row_and_numeric_entities(spark):
    page = "<table><tr><td colspan=2>Members</td></tr><tr><th>Name</th><th>Symbol</th></tr><tr><td>x</td><td>BRK&#46;B</td></tr><tr><td>y</td><td>A&#x26;B&#9999999;</td></tr></table>"
    pages = spark.createDataFrame([(1, page)], "page_id bigint, html string")
    assert {r.ticker for r in members.member_symbols(pages).collect()} == {"BRK.B", "A&B&#9999999;"}


def test_momentum_groups_equal_a_plain_computation(spark, data_root):
    folder = f"{data_root}/sf0.01"
    feats = research.Research(spark, folder).features(lookbacks=research.MOMENTUM_LOOKBACKS, field="Adj Close").toPandas()
    got = {(r.lookback, r.group_no): (r.n_days, r.final_growth) for r in research.momentum_portfolios(spark, folder).collect()}
    want = {}
    for n in research.MOMENTUM_LOOKBACKS:
        growth = dict.fromkeys(range(1, 6), (0, 1.0))
        for _, day in feats.groupby("date"):
            m = len(day)
            if m >= 5:
                ordered = day.sort_values([f"ret_{n}d", "ticker"])["fwd_ret_1d"].tolist()
                for g in growth:
                    own = [x for k, x in enumerate(ordered) if 5 * k // m + 1 == g]
                    growth[g] = (growth[g][0] + 1, growth[g][1] * (1 + sum(own) / len(own)))
        want |= {(n, g): v for g, v in growth.items() if v[0]}
    assert want and got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1]) for k in want)


def test_study_counts_its_stored_pairs_and_quartiles(spark, data_root):
    folder = f"{data_root}/sf0.001"
    figures = {(r.section, r.label): r.value for r in research.rsi_study(spark, folder).collect()}
    pairs = research.Research(spark, folder).study_pairs()
    assert figures["pairs", "n_pairs"] == pairs.count() > 0
    low = [r.rsi for r in research.oversold_rows(spark, folder).collect()]
    assert figures["oversold", "rsi.n"] == len(low)
    assert np.isclose(figures["oversold", "rsi.p25"], np.quantile(low, 0.25))


def test_refresh_follows_the_universe_and_equals_a_full_build(spark, tmp_path):
    def refresh(folder: str, tickers: str) -> IndicatorRefresh:
        universe = spark.createDataFrame([(t,) for t in tickers], "ticker string")
        return IndicatorRefresh(spark, f"{tmp_path}/{folder}", universe, start="2024-01-01", end="2025-01-01", min_obs=3, window=2)

    days = range(1, 13)
    first = [bar(t, d, 10.0 + (d * k) % 7) for k, t in enumerate("ABCD", 2) for d in days]
    correction = [bar("A", 5, 99.0, 10**9 + 1)]
    step = refresh("stepwise", "ABC")
    assert step.apply(spark.createDataFrame(first, BARS), "one")
    step = refresh("stepwise", "ABD")
    assert step.apply(spark.createDataFrame(correction, BARS), "two")
    assert not step.apply(spark.createDataFrame(correction, BARS), "two")
    whole = refresh("whole", "ABD")
    whole.apply(spark.createDataFrame(first + correction, BARS), "all")
    rows = sorted(map(tuple, step.current().collect()), key=str)
    assert rows == sorted(map(tuple, whole.current().collect()), key=str)
    assert {r[0] for r in rows} == set("ABD")
