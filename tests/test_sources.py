"""Sources and sinks on small inputs built here: pages, bars, CSV, snapshots."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from panelkit.operators import panel
from panelkit.operators.udf import grouped_transform
from panelkit.sources import bars as bars_source
from panelkit.sources import csv_panel, members
from panelkit.sources.store import Store, VersionedTable
from panelkit.streaming.closes import CloseUpsert

D = dt.date
T = dt.datetime

# Made-up member pages: a padded, linked, upper-case table with a decoy after it.
PAGE_OK = """<html><body><p>Intro text</p>
<TABLE class="x"><thead><TR><TH> Security </TH><TH>
 Symbol </TH></TR></thead><tbody>
<TR><TD>Alpha &amp; Co.</TD><TD> <a href="#">AAA</a>\t</TD></TR>
<TR><TD>Beta</TD><TD>BRK.B</TD></TR>
<TR><TD>Gamma</TD><TD>X.BC</TD></TR>
<TR><TD>Delta</TD><TD>Y.A</TD></TR>
<TR><TD>Eps</TD><TD>ZB</TD></TR>
<TR><TD>Dup</TD><TD>AAA</TD></TR>
<TR><TD>Empty</TD><TD> </TD></TR>
</tbody></TABLE>
<table><tr><th>Symbol</th></tr><tr><td>DECOY</td></tr></table></body></html>"""
PAGE_NO_SYMBOL = "<table><tr><th>Name</th></tr><tr><td>x</td></tr></table><table><tr><th>Symbol</th></tr><tr><td>NOPE</td></tr></table>"
PAGE_NO_TABLE = "<html><p>moved</p></html>"
PAGE_OLD = "<table><tr><th>Symbol</th></tr><tr><td>OLD</td></tr><tr><td>AAA</td></tr></table>"


def pages(spark):
    rows = [
        (1, "u1", T(2025, 1, 1), PAGE_OLD),
        (2, "u1", T(2025, 2, 1), PAGE_OK),
        (3, "u2", T(2025, 2, 1), PAGE_NO_SYMBOL),
        (4, "u3", T(2025, 2, 1), PAGE_NO_TABLE),
    ]
    return spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp_ntz, html string")


def test_member_symbols_use_the_first_table_only(spark):
    got = {(r.page_id, r.ticker) for r in members.member_symbols(pages(spark)).collect()}
    assert got == {(1, "OLD"), (1, "AAA"), (2, "AAA"), (2, "BRK.B"), (2, "X.BC"), (2, "Y.A"), (2, "ZB")}


def test_universe_drops_share_classes_and_old_fetches(spark):
    got = {r.ticker: r.n_lists for r in members.current_universe(pages(spark)).collect()}
    assert got == {"AAA": 1, "Y.A": 1, "ZB": 1}


def test_page_validation_statuses(spark):
    got = {r.page_id: (r.status, r.n_symbols, r.n_share_class, r.is_latest) for r in members.validate_member_pages(pages(spark)).collect()}
    assert got == {
        1: ("ok", 2, 0, False),
        2: ("ok", 5, 2, True),
        3: ("no_symbol_column", 0, 0, True),
        4: ("no_table", 0, 0, True),
    }


def test_membership_changes_between_fetches(spark):
    got = {(r.page_id, r.ticker, r.change) for r in members.membership_changes(pages(spark)).collect()}
    assert got == {(2, "OLD", "removed"), (2, "BRK.B", "added"), (2, "X.BC", "added"), (2, "Y.A", "added"), (2, "ZB", "added")}


BARS_SCHEMA = "ticker string, trade_date date, field string, value double, batch_id bigint, received_at timestamp_ntz"


def bars(spark):
    nan = float("nan")
    rows = [
        ("A", D(2024, 1, 2), "Close", 10.0, 1, T(2024, 1, 2, 22)),
        ("A", D(2024, 1, 2), "Close", 10.0, 1, T(2024, 1, 2, 22)),  # exact repeat
        ("A", D(2024, 1, 2), "Close", 11.0, 2, T(2024, 1, 5, 3)),  # correction
        ("A", D(2024, 1, 3), "Close", 12.0, 1, T(2024, 1, 3, 22)),
        ("A", D(2024, 1, 3), "Close", nan, 3, T(2024, 1, 9, 3)),  # later NaN deletes
        ("A", D(2024, 1, 4), "Close", 5.0, 4, T(2024, 1, 4, 22)),
        ("A", D(2024, 1, 4), "Close", 6.0, 5, T(2024, 1, 4, 22)),  # same arrival, larger batch wins
        ("A", D(2024, 1, 4), "Adj Close", 99.0, 9, T(2024, 2, 1)),
        ("A", D(2024, 1, 5), "Close", 0.0, 6, T(2024, 1, 5, 22)),  # zero is valid
        ("B", D(2024, 1, 2), "Close", -1.0, 7, T(2024, 1, 2, 22)),
        ("B", D(2024, 1, 3), "Close", float("inf"), 7, T(2024, 1, 3, 22)),
    ]
    return spark.createDataFrame(rows, BARS_SCHEMA)


def test_current_closes_follow_the_latest_delivery(spark):
    got = {(r.ticker, r.date): r.close for r in bars_source.current_closes(bars(spark)).collect()}
    assert got == {
        ("A", D(2024, 1, 2)): 11.0,
        ("A", D(2024, 1, 4)): 6.0,
        ("A", D(2024, 1, 5)): 0.0,
        ("B", D(2024, 1, 2)): -1.0,
        ("B", D(2024, 1, 3)): float("inf"),
    }


def test_ingest_quarantines_with_reasons(spark):
    clean, quarantine = bars_source.ingest_bars(bars(spark))
    kept = {(r.ticker, r.trade_date, r.field): (r.value, r.n_deliveries) for r in clean.collect()}
    assert kept[("A", D(2024, 1, 2), "Close")] == (11.0, 2)
    assert ("A", D(2024, 1, 3), "Close") not in kept
    reasons = {(r.ticker, r.trade_date): r.reason for r in quarantine.collect()}
    assert reasons == {("A", D(2024, 1, 3)): "missing", ("B", D(2024, 1, 2)): "negative", ("B", D(2024, 1, 3)): "infinite"}


def test_bar_quality_counts(spark):
    q = {r.ticker: r for r in bars_source.bar_quality(bars(spark)).collect()}
    a = q["A"]
    assert (a.n_rows, a.n_repeats, a.n_cells, a.n_revised, a.n_missing, a.n_zero_close) == (9, 1, 5, 3, 1, 1)
    assert a.n_late == 3 and (a.first_date, a.last_date) == (D(2024, 1, 2), D(2024, 1, 5))


def test_schema_is_validated(spark):
    bad = spark.createDataFrame([("A", "x")], "ticker string, field string")
    try:
        bars_source.validate_bars_schema(bad)
    except ValueError as err:
        assert "trade_date" in str(err)
    else:
        raise AssertionError("missing columns were accepted")


def test_csv_round_trip_and_quarantine(spark):
    rows = [("AAA", D(2024, 1, 2), 12.3400001525879), ("BRK.B", D(2024, 1, 2), None), ("AAA", D(2024, 1, 3), 1e-7), ("BRK.B", D(2024, 1, 3), 5.0)]
    long = spark.createDataFrame(rows, "ticker string, date date, close double")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wide"
    csv_panel.write_wide_csv(long, path, ["AAA", "BRK.B"])
    back, quarantine = csv_panel.read_wide_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    assert quarantine.count() == 0
    # A made-up corrupt line appended as its own part file.
    spark.createDataFrame([("Date,AAA,BRK.B",), ("2024/01/04,x,1",)], "value string").coalesce(1).write.text(path + "/extra")
    back2, quarantine2 = csv_panel.read_wide_csv(spark, path + "/*")
    assert quarantine2.count() == 1 and back2.count() == 4


def test_snapshots_are_keyed_and_reused(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    calls = []

    def build():
        calls.append(1)
        return spark.range(3)

    assert store.snapshot("t", {"a": 1}, build).count() == 3
    assert store.snapshot("t", {"a": 1}, build).count() == 3
    assert len(calls) == 1
    store.snapshot("t", {"a": 2}, build)
    assert len(calls) == 2
    # A stopped run: an attempt folder with a part file but no _SUCCESS marker.
    partial = Path(store.folder("t", {"a": 3})) / "a0000000000000-partial"
    partial.mkdir(parents=True)
    (partial / "part-00000.parquet").write_bytes(b"not finished")
    assert not store.is_complete("t", {"a": 3})
    store.snapshot("t", {"a": 3}, build)
    assert store.is_complete("t", {"a": 3}) and len(calls) == 3


def test_grouped_transform_aligns_omitted_rows(spark):
    df = spark.createDataFrame([("T", D(2024, 1, i), float(i)) for i in range(1, 6)], "ticker string, date date, x double")
    out = grouped_transform(df, "ticker", "date", ["x"], lambda s: s.rolling(2).mean().dropna())
    got = [r.x_out for r in out.orderBy("date").collect()]
    assert got == [None, 1.5, 2.5, 3.5, 4.5]


def test_upsert_is_idempotent_and_deletes(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/closes"
    up = CloseUpsert(spark, root)
    rows = bars(spark)
    early = rows.filter(F.col("received_at") < T(2024, 1, 6))
    late = rows.filter(F.col("received_at") >= T(2024, 1, 6))
    assert up.apply(early, "r1") and up.apply(late, "r2")
    assert not up.apply(early, "r1")
    got = {(r.ticker, r.date): r.close for r in up.current().collect()}
    once = {(r.ticker, r.date): r.close for r in bars_source.current_closes(rows).collect()}
    assert got == once
    assert len(VersionedTable(spark, root).versions()) == 2


def test_calendar_index_positions(spark):
    prices = spark.createDataFrame([("A", D(2024, 1, 3), 1.0), ("B", D(2024, 1, 1), 2.0), ("A", D(2024, 1, 1), 3.0)], "ticker string, date date, close double")
    cal = {r.date: (r.cal_idx, r.n_cal) for r in panel.calendar_index(prices).collect()}
    assert cal == {D(2024, 1, 1): (0, 2), D(2024, 1, 3): (1, 2)}


def test_revisions_treat_missing_as_one_value(spark):
    # Each cell has two deliveries: NaN then NULL (both missing), -0.0 then
    # 0.0 (equal), 5.0 twice, NULL then 5.0 (revised), 5.0 then 6.0 (revised).
    pairs = {
        D(2024, 1, 2): (float("nan"), None),
        D(2024, 1, 3): (-0.0, 0.0),
        D(2024, 1, 4): (5.0, 5.0),
        D(2024, 1, 5): (None, 5.0),
        D(2024, 1, 8): (5.0, 6.0),
    }
    rows = [
        ("R", day, "Close", value, batch, T(2024, 1, 9, batch))
        for day, values in pairs.items()
        for batch, value in enumerate(values, start=1)
    ]
    schema = "ticker string, trade_date date, field string, value double, batch_id bigint, received_at timestamp_ntz"
    (r,) = bars_source.bar_quality(spark.createDataFrame(rows, schema)).collect()
    assert (r.n_cells, r.n_revised, r.n_missing) == (5, 2, 1)
