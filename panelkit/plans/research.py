"""Research jobs over a folder of source tables.

Every public function here takes ``(spark, data_dir)``: ``data_dir`` holds
``bars.parquet``, ``member_pages.parquet``, ``price_requests.parquet`` and
``strategy_specs.parquet``. The chain is

    bars -> current closes ---------------------------\\
    member pages -> current universe -> universe panel (snapshot)
        -> return features (snapshot) -> indicator table (snapshot)
        -> benchmark, backtests, study

Snapshots live under the session's ``spark.checkpoint.dir`` (see
:mod:`panelkit.sources.store`), keyed by source paths and parameters, so a
step whose output is complete is read instead of recomputed, and a stopped run
leaves nothing that counts as complete.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import TRADING_DAYS, fixed_bins, threshold_signal
from panelkit.operators import backtest as bt
from panelkit.operators import indicators, panel, performance, returns, study, udf
from panelkit.sources import bars as bars_source
from panelkit.sources import csv_panel
from panelkit.sources import members
from panelkit.sources import requests as price_requests
from panelkit.sources.feed import CellFeed
from panelkit.sources.store import ChangeTable, Store, args_key, new_attempt_id, source_state

# Defaults of the universe history load: full range (end exclusive) and the
# minimum number of prices a ticker needs.
UNIVERSE_START = "2000-01-01"
UNIVERSE_END = "2025-10-21"
MIN_OBS = 100

# Defaults of a caller's ticker history: short range, end exclusive.
HISTORY_START = "2025-10-01"
HISTORY_END = "2025-10-24"

# Indicator window, buy threshold, fixed band edges and histogram bins.
RSI_WINDOW = 14
BUY_BELOW = 30.0
RSI_EDGES = (0.0, 30.0, 70.0, 100.0)
OVERBOUGHT = 70.0
HIST_BINS = 50

# Trailing returns by which momentum portfolios are sorted, and their number.
MOMENTUM_LOOKBACKS = (1, 2, 5, 21, 252)
MOMENTUM_GROUPS = 5

STRATEGY_NAME = f"rsi{RSI_WINDOW}_below{int(BUY_BELOW)}"
STUDY_COLUMNS = ("ret_1d", "fwd_ret_1d", "rsi")


class Research:
    """Source tables of one data folder plus the snapshot store."""

    def __init__(self, spark: SparkSession, data_dir: str, store: Store | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.store = store or Store.from_session(spark)
        self._states: dict[str, str] = {}

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def state(self, table: str) -> str:
        """The table's path and file state, by which results over it are stored."""
        if table not in self._states:
            self._states[table] = source_state(self.spark, self.path(table))
        return self._states[table]

    # ---- sources -------------------------------------------------------

    def bars(self) -> DataFrame:
        return bars_source.read_bars(self.spark, self.path("bars"))

    def pages(self) -> DataFrame:
        return self.spark.read.parquet(self.path("member_pages"))

    def requests(self) -> DataFrame:
        return self.spark.read.parquet(self.path("price_requests"))

    def specs(self) -> DataFrame:
        return self.spark.read.parquet(self.path("strategy_specs"))

    def cells(self) -> DataFrame:
        """Resolved bar cells with a quarantine reason; only files that are new to the feed are read."""
        return CellFeed(self.store, self.path("bars")).current()

    def closes(self, field: str = "Close") -> DataFrame:
        """Current present values of ``field`` per ticker and day."""
        return bars_source.closes_from_cells(self.cells(), field)

    def ingest(self) -> tuple[DataFrame, DataFrame]:
        """Stored clean bars table and quarantine: the partitions of the resolved cells."""
        cells = self.cells()
        # Partition values come back as strings; the cast reads them as flags.
        usable = F.col("usable").cast("boolean")
        clean = bars_source.clean_cells(cells.filter(usable))
        quarantine = bars_source.quarantined_cells(cells.filter(~usable))
        return clean, quarantine

    def universe(self) -> DataFrame:
        """Current member universe, stored once per pages table.

        A small dimension (one row per listed symbol) that many jobs join
        against; storing it parses the pages once, and the stored size lets
        Spark's size estimate decide whether a join broadcasts it.
        """
        return self.store.snapshot(
            "universe",
            {"pages": self.state("member_pages")},
            lambda: members.current_universe(self.pages()),
        )

    # ---- universe panel ------------------------------------------------

    def panel_args(self, start: str, end: str, min_obs: int, field: str) -> dict:
        return {
            "bars": self.state("bars"),
            "pages": self.state("member_pages"),
            "start": start,
            "end": end,
            "min_obs": min_obs,
            "field": field,
        }

    def universe_prices(
        self,
        start: str = UNIVERSE_START,
        end: str = UNIVERSE_END,
        field: str = "Close",
        universe: DataFrame | None = None,
    ) -> DataFrame:
        """Current closes in ``[start, end)`` of the tickers of ``universe``, by default today's."""
        in_range = panel.date_range(self.closes(field), start, end)
        return panel.restrict_tickers(in_range, self.universe() if universe is None else universe)

    def build_universe_panel(
        self, start: str, end: str, min_obs: int, field: str = "Close", universe: DataFrame | None = None
    ) -> DataFrame:
        prices = self.universe_prices(start, end, field, universe)
        calendar = panel.calendar_index(prices)
        return panel.align_to_calendar(
            prices,
            calendar,
            leading=True,
            min_obs=min_obs,
        )

    def universe_panel(
        self,
        start: str = UNIVERSE_START,
        end: str = UNIVERSE_END,
        min_obs: int = MIN_OBS,
        field: str = "Close",
    ) -> DataFrame:
        """Dense universe panel snapshot ``(ticker, cal_idx, date, close, filled)``."""
        args = self.panel_args(start, end, min_obs, field)
        return self.store.snapshot(
            "universe_panel", args, lambda: self.build_universe_panel(start, end, min_obs, field)
        )

    # ---- features and indicator ---------------------------------------

    def features(self, lookbacks=(1,), fill: bool = True, field: str = "Close") -> DataFrame:
        """Return feature snapshot over the default universe panel."""
        args = {
            **self.panel_args(UNIVERSE_START, UNIVERSE_END, MIN_OBS, field),
            "lookbacks": list(lookbacks),
            "fill": fill,
        }
        return self.store.snapshot(
            "return_features",
            args,
            lambda: returns.return_features(
                self.universe_panel(field=field), lookbacks, fill=fill
            ),
        )

    def rsi_table(self, window: int = RSI_WINDOW) -> DataFrame:
        """Indicator table snapshot ``(ticker, date, ret_1d, fwd_ret_1d, rsi)``."""
        args = {**self.panel_args(UNIVERSE_START, UNIVERSE_END, MIN_OBS, "Close"), "rsi": window}

        def build() -> DataFrame:
            feats = self.features().select("ticker", "date", "ret_1d", "fwd_ret_1d")
            return indicators.add_rsi(feats, [window])

        return self.store.snapshot("rsi_feature_table", args, build)

    @cached_property
    def rsi(self) -> DataFrame:
        return self.rsi_table()

    def study_pairs(self) -> DataFrame:
        """Stored indicator values with the next day's return, the points of the study's scatter plot."""
        args = {**self.panel_args(UNIVERSE_START, UNIVERSE_END, MIN_OBS, "Close"), "rsi": RSI_WINDOW}
        return self.store.snapshot("rsi_study_pairs", args, lambda: study.complete_pairs(self.rsi, "rsi", "fwd_ret_1d"))

    # ---- backtest ------------------------------------------------------

    def strategy_daily(self) -> DataFrame:
        """Daily benchmark and indicator-rule returns, long by series."""
        df = self.rsi
        return bt.daily_series(df, {STRATEGY_NAME: threshold_signal("rsi", BUY_BELOW)})

    def backtest_outputs(self) -> dict[str, DataFrame]:
        """Stored curves, yearly returns and metrics of benchmark and rule."""
        args = {**self.panel_args(UNIVERSE_START, UNIVERSE_END, MIN_OBS, "Close"), "rule": STRATEGY_NAME}
        daily = self.store.snapshot("strategy_daily", args, self.strategy_daily)
        parts = bt.backtest(daily)
        return {name: self.store.snapshot(f"strategy_{name}", args, lambda df=df: df) for name, df in parts.items()}

    def benchmark_daily(self) -> DataFrame:
        daily = performance.equal_weight_returns(self.features())
        return daily.select(F.lit(bt.BENCHMARK).alias("series"), "date", "ret")

    def benchmark_outputs(self) -> dict[str, DataFrame]:
        """Stored benchmark curve, yearly returns and metrics."""
        args = self.panel_args(UNIVERSE_START, UNIVERSE_END, MIN_OBS, "Close")
        daily = self.store.snapshot("benchmark_daily", args, self.benchmark_daily)
        tables = {"curves": "benchmark_growth_curve", "yearly": "benchmark_yearly_returns", "metrics": "benchmark_metrics"}
        return {name: self.store.snapshot(tables[name], args, lambda df=df: df) for name, df in bt.backtest(daily).items()}


# ---------------------------------------------------------------------------
# Sources and panels


def current_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current unadjusted close per ticker and day from the latest delivery."""
    return Research(spark, data_dir).closes()


def ticker_observation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current close count and first and last priced date per ticker."""
    return panel.observation_counts(Research(spark, data_dir).closes())


def approx_distinct_tickers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct tickers with a delivered close per calendar year."""
    return bars_source.approx_tickers_per_year(Research(spark, data_dir).bars())


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ticker repeats, corrections, late arrivals, missing and zero prices."""
    return bars_source.bar_quality(Research(spark, data_dir).bars())


def bars_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve deliveries, quarantine unusable cells and store the clean table."""
    clean, _ = Research(spark, data_dir).ingest()
    return clean


def member_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols in the first table of every stored member page."""
    return members.member_symbols(Research(spark, data_dir).pages())


def current_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols on the latest fetch of each list, share classes excluded."""
    return Research(spark, data_dir).universe()


def member_page_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every stored page; unusable pages are also stored apart."""
    r = Research(spark, data_dir)
    checked = members.validate_member_pages(r.pages())
    r.store.write_once(
        "member_pages_quarantine", {"pages": r.state("member_pages")}, checked.filter("status <> 'ok'")
    )
    return checked


def membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols added and removed between consecutive fetches of a list."""
    return members.membership_changes(Research(spark, data_dir).pages())


def universe_close_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-universe close panel on its shared calendar, sparse tickers removed."""
    return Research(spark, data_dir).universe_panel().select("ticker", "date", "close")


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar of the universe load with the number of tickers priced per day."""
    return panel.daily_counts(Research(spark, data_dir).universe_prices())


def dense_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universe tickers with enough prices in the default range."""
    return panel.dense_tickers(Research(spark, data_dir).universe_prices(), MIN_OBS)


def aligned_close_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticker on every trading date of the whole feed, NULL where unpriced."""
    r = Research(spark, data_dir)
    closes = r.closes()
    calendar = panel.calendar_index(closes)
    dense = panel.align_to_calendar(closes, calendar, leading=True)
    return dense.select("ticker", "date", "close")


def filled_close_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universe panel with each missing close carried forward."""
    dense = Research(spark, data_dir).universe_panel()
    return dense.select(
        "ticker",
        "date",
        "close",
        F.col("filled").alias("filled_close"),
        (F.col("close").isNull() & F.col("filled").isNotNull()).alias("is_filled"),
    )


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced span, prices held and missing calendar days per universe ticker."""
    dense = Research(spark, data_dir).universe_panel().select("ticker", "date", "close")
    return panel.panel_coverage(dense)


def wide_close_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The universe panel pivoted to one row per date and one column per ticker."""
    dense = Research(spark, data_dir).universe_panel()
    tickers = [row.ticker for row in dense.select("ticker").distinct().orderBy("ticker").collect()]
    return panel.long_to_wide(dense, tickers).orderBy("date")


def ticker_close_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close panel for a caller's tickers on its own calendar; here the defaults."""
    r = Research(spark, data_dir)
    return price_requests.ticker_history(r.closes(), r.universe(), None, HISTORY_START, HISTORY_END)


def price_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and normalised tickers and range of every stored request."""
    r = Research(spark, data_dir)
    known = r.bars().select("ticker")
    return price_requests.validate_requests(r.requests(), known, HISTORY_START, HISTORY_END)


def price_request_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve every valid request with its panel, reusing stored snapshots."""
    r = Research(spark, data_dir)
    validated = price_requests.validate_requests(
        r.requests(), r.bars().select("ticker"), HISTORY_START, HISTORY_END
    )
    source = {"bars": r.state("bars"), "pages": r.state("member_pages")}
    return price_requests.serve_requests(r.store, source, validated, r.closes(), r.universe(), r.state("price_requests"))


def wide_csv_snapshot(r: Research) -> str:
    """Path of the stored wide CSV of the default universe panel, written once."""
    args = r.panel_args(UNIVERSE_START, UNIVERSE_END, MIN_OBS, "Close")
    folder = r.store.folder("close_csv", args)
    path = r.store.complete_attempt(folder)
    if path is None:
        path = f"{folder}/{new_attempt_id()}"
        dense = r.universe_panel().select("ticker", "date", "close")
        tickers = [row.ticker for row in dense.select("ticker").distinct().orderBy("ticker").collect()]
        csv_panel.write_wide_csv(dense, path, tickers)
    return path


def csv_price_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the universe close panel as a wide CSV snapshot and read it back wide."""
    path = wide_csv_snapshot(Research(spark, data_dir))
    names = csv_panel.read_header(spark, path)
    return spark.read.schema(csv_panel.wide_schema(names)).option("header", True).csv(path)


def scanned_prices(store: Store, path: str) -> DataFrame:
    """Long prices of a wide CSV dataset; lines that do not parse are stored as ``csv_quarantine``."""
    prices, quarantine = csv_panel.read_wide_csv(store.spark, path)
    store.write_once("csv_quarantine", {"csv": source_state(store.spark, path)}, quarantine)
    return prices


# ---------------------------------------------------------------------------
# Return features


def return_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing and forward one-day returns on the filled universe panel."""
    return Research(spark, data_dir).features().select("ticker", "date", "ret_1d", "fwd_ret_1d")


def return_features_two_lookbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward return plus trailing one- and two-day returns."""
    return Research(spark, data_dir).features((1, 2)).select(
        "ticker", "date", "fwd_ret_1d", "ret_1d", "ret_2d"
    )


def return_features_unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-day returns without carrying prices over gaps."""
    return Research(spark, data_dir).features(fill=False).select(
        "ticker", "date", "ret_1d", "fwd_ret_1d"
    )


def forward_return_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next-day label on every panel cell, no row dropped."""
    dense = Research(spark, data_dir).universe_panel()
    return returns.return_features(dense, ()).select("ticker", "date", "fwd_ret_1d")


def adjusted_close_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The universe panel of the vendor's adjusted closes, stored and shared with the adjusted features."""
    dense = Research(spark, data_dir).universe_panel(field="Adj Close")
    return dense.select("ticker", "date", F.col("close").alias("adj_close"))


def momentum_returns(feats: DataFrame, lookbacks: Sequence[int], groups: int) -> DataFrame:
    """Mean next-day return ``(lookback, group_no, date, ret)`` of each day's tickers in groups by trailing return.

    Rows are dealt by date once, and every lookback sorts them there.
    """
    day = Window.partitionBy("date")
    places = [F.row_number().over(day.orderBy(f"ret_{n}d", "ticker")).alias(f"k_{n}") for n in lookbacks]
    placed = feats.select("date", "fwd_ret_1d", F.count("*").over(day).alias("m"), *places).where(F.col("m") >= groups)

    def group_no(n: int) -> Column:
        return (F.floor(groups * (F.col(f"k_{n}") - 1) / F.col("m")) + 1).cast("int").alias("group_no")

    dealt = F.array(*[F.struct(F.lit(n).alias("lookback"), group_no(n)) for n in lookbacks])
    rows = placed.select("date", "fwd_ret_1d", F.inline(dealt))
    return rows.groupBy("lookback", "group_no", "date").agg(F.avg("fwd_ret_1d").alias("ret"))


def momentum_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performance of five portfolios per lookback, dealt daily by trailing adjusted return.

    Group 1 holds a day's weakest tickers and 5 its strongest. All lookbacks use the same rows, those
    with every trailing return, on dates with at least one ticker for each group.
    """
    feats = Research(spark, data_dir).features(lookbacks=MOMENTUM_LOOKBACKS, field="Adj Close")
    daily = momentum_returns(feats, MOMENTUM_LOOKBACKS, MOMENTUM_GROUPS)
    return performance.series_metrics(daily, ["lookback", "group_no"])


def adjusted_return_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features computed from the vendor's adjusted close."""
    return Research(spark, data_dir).features(field="Adj Close").select(
        "ticker", "date", "ret_1d", "fwd_ret_1d"
    )


def merged_lookback_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer merge of separately built one- and two-day return tables."""
    dense = Research(spark, data_dir).universe_panel()
    one = returns.trailing_returns(dense, 1)
    two = returns.trailing_returns(dense, 2)
    return returns.merge_features(one, two).select("ticker", "date", "ret_1d", "ret_2d")


def single_ticker_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trailing return series of the first ticker of the feature table."""
    return returns.first_ticker_slice(Research(spark, data_dir).features())


def panel_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five feature rows in ticker and date order."""
    feats = Research(spark, data_dir).features().select("ticker", "date", "ret_1d", "fwd_ret_1d")
    return returns.head_rows(feats, 5).select("rn", "ticker", "date", "ret_1d", "fwd_ret_1d")


# ---------------------------------------------------------------------------
# Indicator


def signed_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the last 14 up-day and 14 down-day returns on every feature row."""
    feats = Research(spark, data_dir).features().select("ticker", "date", "ret_1d")
    means = indicators.signed_rolling_means(feats, [RSI_WINDOW])
    return means.select(
        "ticker",
        "date",
        "ret_1d",
        F.col(f"gain_{RSI_WINDOW}").alias("gain"),
        F.col(f"loss_{RSI_WINDOW}").alias("loss"),
    )


def rsi_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with the 14-day indicator added per ticker."""
    return Research(spark, data_dir).rsi.select("ticker", "date", "ret_1d", "fwd_ret_1d", "rsi")


# ---------------------------------------------------------------------------
# Benchmark


def equal_weight_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean forward return across tickers per date."""
    return performance.equal_weight_returns(Research(spark, data_dir).features())


def benchmark_growth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of one unit in the equal-weight benchmark."""
    curves = Research(spark, data_dir).benchmark_outputs()["curves"]
    return curves.select("date", "ret", "growth")


def benchmark_yearly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compounded percent return of the benchmark per calendar year."""
    yearly = Research(spark, data_dir).benchmark_outputs()["yearly"]
    return yearly.select("year", "return_pct", "n_days")


def benchmark_ytd_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running year-to-date percent return of the benchmark."""
    r = Research(spark, data_dir)
    return performance.ytd_returns(r.benchmark_daily()).select("date", "ytd_pct")


def series_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, second and last growth of the benchmark curve."""
    curve = performance.growth_curve(Research(spark, data_dir).benchmark_daily())
    return performance.series_endpoints(curve)


def benchmark_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth rate and Sharpe ratio of the benchmark; curve and years are stored."""
    return Research(spark, data_dir).benchmark_outputs()["metrics"]


def ticker_buy_hold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth rate and Sharpe ratio of holding each ticker alone."""
    feats = Research(spark, data_dir).features()
    daily = feats.select("ticker", "date", F.col("fwd_ret_1d").alias("ret"))
    return performance.series_metrics(daily, ["ticker"])


def ticker_yearly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compounded percent return per ticker and calendar year."""
    feats = Research(spark, data_dir).features()
    daily = feats.select("ticker", "date", F.col("fwd_ret_1d").alias("ret"))
    return performance.calendar_returns(daily, ["ticker"])


# ---------------------------------------------------------------------------
# Backtests


def threshold_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position per ticker and day from the indicator rule."""
    df = Research(spark, data_dir).rsi
    return bt.threshold_positions(df, BUY_BELOW).select("ticker", "date", "rsi", "position")


def position_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day return earned by the rule's position."""
    df = bt.position_returns(bt.threshold_positions(Research(spark, data_dir).rsi, BUY_BELOW))
    return df.select("ticker", "date", "position", "strategy_ret")


def rsi_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the indicator rule and the benchmark; curves and years stored."""
    return Research(spark, data_dir).backtest_outputs()["metrics"]


def strategy_vs_benchmark_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strategy growth beside benchmark growth on the benchmark's dates."""
    curves = Research(spark, data_dir).backtest_outputs()["curves"]
    joined = bt.side_by_side_curves(curves, bt.BENCHMARK, STRATEGY_NAME)
    return joined.select(
        "date",
        F.col("left_growth").alias("benchmark_growth"),
        F.col("right_growth").alias("strategy_growth"),
    )


def yearly_returns_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-year returns of the rule beside the benchmark's."""
    yearly = Research(spark, data_dir).backtest_outputs()["yearly"]
    joined = bt.side_by_side_years(yearly, bt.BENCHMARK, STRATEGY_NAME)
    return joined.select(
        "year", F.col("left_pct").alias("benchmark_pct"), F.col("right_pct").alias("strategy_pct")
    )


def strategy_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest fall from a running peak of the rule's and the benchmark's growth.

    The risk figure beside growth rate and Sharpe: per series, the largest
    percent drop of the growth curve below its earlier peak, with the peak
    and trough dates.
    """
    curves = Research(spark, data_dir).backtest_outputs()["curves"]
    return performance.max_drawdowns(curves).select(
        "series", "n_days", "max_drawdown_pct", "peak_date", "trough_date"
    )


def strategy_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the indicator rule changes position, per calendar year.

    Backtests here carry no costs, so the number of entries and exits tells
    how much a cost-free result flatters the rule.
    """
    positions = bt.threshold_positions(Research(spark, data_dir).rsi, BUY_BELOW)
    return bt.position_turnover(positions.select("ticker", "date", "position")).select(
        "year", "n_rows", "n_held", "n_entries", "n_exits", "turnover"
    )


def custom_strategy_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions from a caller's rule: here, hold in the deep oversold band."""
    df = Research(spark, data_dir).rsi

    def deep_oversold(signal: Column) -> Column:
        return (signal < 20.0).cast("int")

    return bt.custom_positions(df, deep_oversold).select("ticker", "date", "rsi", "position")


def backtest_rule(r: Research, name: str, rule: Callable[[Column], Column], version: str = "") -> dict[str, DataFrame]:
    """Stored growth curves, yearly returns and metrics of a caller's rule and the benchmark.

    ``rule`` maps the indicator column to a position, a real number. Results are stored by ``name`` and by the
    rule's expression, so a changed rule is computed anew. Of a Python function inside a rule the
    expression shows only its name; raise ``version`` when such a function changes.
    """
    told = str(rule(F.col("rsi")))
    args = {**r.panel_args(UNIVERSE_START, UNIVERSE_END, MIN_OBS, "Close"), "custom_rule": [name, told, version]}
    held = bt.custom_positions(r.rsi, rule)
    daily = r.store.snapshot("custom_daily", args, lambda: bt.daily_series(held, {"custom": F.col("position")}))
    parts = bt.backtest(daily)
    return {k: r.store.snapshot(f"custom_{k}", args, lambda df=df: df) for k, df in parts.items()}


def custom_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of a caller's rule beside the benchmark: here, the further below 50 the more is held."""
    return backtest_rule(Research(spark, data_dir), "linear around 50", lambda rsi: (50.0 - rsi) / 50.0)["metrics"]


def grouped_user_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's series function per ticker, aligned back to every feature row.

    Here the function is a five-row mean of the trailing return that omits its
    warm-up rows, which come back NULL.
    """
    feats = Research(spark, data_dir).features().select("ticker", "date", "ret_1d", "fwd_ret_1d")

    def five_row_mean(series):
        return series.rolling(5).mean().dropna()

    return udf.grouped_transform(feats, "ticker", "date", ["ret_1d"], five_row_mean, suffix="_mean5")


def grid_returns(r: Research) -> tuple[DataFrame, DataFrame]:
    """Daily returns of every stored strategy spec, long by strategy_id."""
    specs = r.specs().select("strategy_id", "name", "rsi_window", "buy_below")
    rows = specs.collect()
    windows = sorted({int(row.rsi_window) for row in rows})
    feats = r.features().select("ticker", "date", "ret_1d", "fwd_ret_1d")
    table = indicators.add_rsi(feats, windows, names=[f"rsi_{w}" for w in windows])
    strategies = {}
    for row in rows:
        below = None if row.buy_below is None or row.buy_below != row.buy_below else float(row.buy_below)
        if below is None:
            position = F.lit(0)
        else:
            position = threshold_signal(f"rsi_{int(row.rsi_window)}", below)
        strategies[str(row.strategy_id)] = position

    def build() -> DataFrame:
        names = list(strategies)
        blocks = [names[i : i + bt.GRID_BLOCK] for i in range(0, max(len(names), 1), bt.GRID_BLOCK)]
        source = table if len(blocks) == 1 else r.store.snapshot("grid_indicators", {**panel_args, "windows": windows}, lambda: table)
        parts = [bt.daily_series(source, {n: strategies[n] for n in block}, benchmark=None) for block in blocks]
        daily = reduce(DataFrame.unionByName, parts)
        return daily.select(F.col("series").cast("bigint").alias("strategy_id"), "date", "ret")

    # Stored once per feed and set of specifications, so the grid's backtest,
    # yearly returns and drawdowns share one indicator pass. The key holds
    # the specifications themselves, so an edited table at the
    # same path never reuses returns built for other rules.
    panel_args = r.panel_args(UNIVERSE_START, UNIVERSE_END, MIN_OBS, "Close")
    args = {
        **panel_args,
        "specs": r.path("strategy_specs"),
        "rules": sorted((str(k), str(v)) for k, v in strategies.items()),
    }
    return r.store.snapshot("grid_daily", args, build), specs


def strategy_grid_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of every stored strategy specification in one job."""
    daily, specs = grid_returns(Research(spark, data_dir))
    metrics = performance.series_metrics(daily, ["strategy_id"])
    return metrics.join(specs.select("strategy_id", "name"), "strategy_id").select(
        "strategy_id",
        "name",
        "n_days",
        "final_growth",
        "cagr_pct",
        "cagr_full_pct",
        "annual_return",
        "annual_vol",
        "sharpe",
    )


def strategy_grid_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest fall from a running peak of every stored strategy's growth curve.

    Ranks the grid by risk as well as return; one window pass per strategy.
    """
    daily, specs = grid_returns(Research(spark, data_dir))
    curve = performance.growth_curve(daily, ["strategy_id"])
    dd = performance.max_drawdowns(curve, ["strategy_id"])
    return dd.join(specs.select("strategy_id", "name"), "strategy_id").select(
        "strategy_id", "name", "n_days", "max_drawdown_pct", "peak_date", "trough_date"
    )


def strategy_grid_yearly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-year percent returns of every stored strategy specification."""
    daily, _ = grid_returns(Research(spark, data_dir))
    return performance.calendar_returns(daily, ["strategy_id"]).select("strategy_id", "year", "return_pct")


# ---------------------------------------------------------------------------
# Study


def rsi_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator distribution in 50 equal-width bins over its observed range."""
    return study.histogram(Research(spark, data_dir).rsi, "rsi", HIST_BINS)


def rsi_return_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator values paired with the next day's return."""
    return study.complete_pairs(Research(spark, data_dir).rsi, "rsi", "fwd_ret_1d")


def rsi_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation matrix of indicator and next-day return."""
    return study.correlation_matrix(Research(spark, data_dir).rsi, ["rsi", "fwd_ret_1d"])


def rsi_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversold, neutral and overbought bands on every indicator row."""
    df = Research(spark, data_dir).rsi
    return df.select("ticker", "date", "rsi", "fwd_ret_1d", fixed_bins("rsi", RSI_EDGES).alias("bucket"))


def rsi_bucket_mean_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean next-day return per indicator band."""
    bands = rsi_buckets(spark, data_dir)
    return study.bucket_means(bands, "bucket", "fwd_ret_1d")


def bucket_return_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean next-day return per indicator band and calendar year."""
    bands = rsi_buckets(spark, data_dir).withColumn("year", F.year("date"))
    return study.bucket_means(bands, "bucket", "fwd_ret_1d", ["year"]).select(
        "year", "bucket", "mean_fwd_ret", "n_rows"
    )


def oversold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows strictly below the oversold threshold."""
    df = Research(spark, data_dir).rsi
    return df.filter(F.col("rsi") < BUY_BELOW).select("ticker", "date", "ret_1d", "fwd_ret_1d", "rsi")


def oversold_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles over oversold rows."""
    return study.describe(oversold_rows(spark, data_dir), STUDY_COLUMNS)


def approx_oversold_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles over oversold rows from mergeable sketches."""
    return study.approx_quartiles(oversold_rows(spark, data_dir), STUDY_COLUMNS)


def daily_rsi_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: rows, rows with an indicator, oversold and overbought counts."""
    return study.breadth(Research(spark, data_dir).rsi, "rsi", BUY_BELOW, OVERBOUGHT)


def oversold_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days a ticker's indicator first drops below the threshold."""
    return study.threshold_entries(Research(spark, data_dir).rsi, "rsi", BUY_BELOW).select(
        "ticker", "date", "rsi", "fwd_ret_1d"
    )


def rsi_return_correlation_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of indicator and next-day return per ticker."""
    return study.correlation_by(Research(spark, data_dir).rsi, "rsi", "fwd_ret_1d", ["ticker"])


def rsi_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of next-day return on the indicator."""
    return study.regression(Research(spark, data_dir).rsi, "rsi", "fwd_ret_1d")


def rolling_rsi_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicator's correlation and band means with the next day's return over the trailing year, day by day.

    Each date's share of the sums is stored. A run reads feature rows only from the date before the earliest
    one that new deliveries touch; all dates are read again when the members or the panel's tickers change.
    """
    r = Research(spark, data_dir)
    tickers = r.rsi.select("ticker").distinct().agg(F.sum(F.xxhash64("ticker").cast("decimal(38,0)"))).first()[0]
    panel_of = {"bars": r.path("bars"), "pages": r.state("member_pages"), "tickers": str(tickers), "rsi": RSI_WINDOW}
    table = ChangeTable(spark, r.store.folder("rsi_study_days", panel_of), ["date"])
    runs = CellFeed(r.store, r.path("bars")).runs()
    applied, newest = table.applied(), args_key({"run": runs[-1][0]})
    if newest not in applied:
        done = [i for i, (run, _) in enumerate(runs) if args_key({"run": run}) in applied]
        new = [day for _, day in runs[done[-1] + 1 :] if day is not None] if done else []
        stored, rows = table.current(), r.rsi
        if done and new:
            first = stored.where(F.col("date") < min(new)).agg(F.max("date")).first()[0]
            if first is not None:
                stored, rows = stored.where(F.col("date") >= first), rows.where(F.col("date") >= first)
        shares = study.daily_shares(rows, "rsi", "fwd_ret_1d", 50.0, RSI_EDGES)
        if stored is not None:  # dates that no longer have rows
            gone = stored.join(shares, "date", "left_anti").withColumn("n", F.lit(0).cast("bigint"))
            shares = shares.unionByName(gone)
        table.commit(shares, newest)
    return study.rolling_study(table.current(), TRADING_DAYS, ["mean_oversold", "mean_neutral", "mean_overbought"])


def rsi_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole indicator study as one long table of labelled figures.

    ``section`` is histogram, pairs, correlation, bands or oversold; ``label``
    names the figure and ``value`` holds it. The scatter pairs are stored beside
    the indicator table as ``rsi_study_pairs``.
    """
    r = Research(spark, data_dir)
    return study.study_summary(
        r.rsi, r.study_pairs(), "rsi", "fwd_ret_1d", HIST_BINS, RSI_EDGES, BUY_BELOW, STUDY_COLUMNS
    )


# ---------------------------------------------------------------------------
# Whole chain


def research_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chain from raw bars and pages to the backtest report.

    Every step is a snapshot, so a run started again after a stop skips the
    steps whose outputs are complete and resumes with the first missing one.
    """
    r = Research(spark, data_dir)
    r.ingest()
    r.universe_panel()
    r.features()
    r.rsi_table()
    r.benchmark_outputs()
    return r.backtest_outputs()["metrics"]
