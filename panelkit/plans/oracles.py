"""Reference SQL for DuckDB: what each research job returns, stated in SQL.

The statements run over the source tables registered as views under their
names (``bars``, ``member_pages``, ``strategy_specs``). They are written
differently from the Spark jobs where possible: the panel is a product of
tickers and calendar with a left join and an ``IGNORE NULLS`` fill, and the
indicator's signed means come from a range join on per-sign sequence numbers
instead of sign-partitioned windows. Tests compare the jobs with them.
"""

from __future__ import annotations


def _with(ctes: list[tuple[str, str]], final: str) -> str:
    body = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes)
    return f"WITH {body}\n{final}\n"


# Clean cell text of member tables: tags removed, entities decoded, trimmed.
_CLEAN = (
    "regexp_replace(replace(replace(replace(replace(replace(replace(replace("
    "regexp_replace({x}, '<[^>]*>', '', 'g'), '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), "
    "'&quot;', '\"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&'), '^\\s+|\\s+$', '', 'g')"
)
_CELLS = "regexp_extract_all({row}, '(?is)<t[hd]\\b[^>]*>(.*?)</t[hd]\\s*>', 1)"

CLOSES = [
    (
        "closes_ranked",
        """  SELECT ticker, trade_date, value,
         row_number() OVER (PARTITION BY ticker, trade_date
                            ORDER BY received_at DESC, batch_id DESC) AS rn
  FROM bars WHERE field = 'Close'""",
    ),
    (
        "closes",
        """  SELECT ticker, trade_date AS date, value AS close FROM closes_ranked
  WHERE rn = 1 AND value IS NOT NULL AND NOT isnan(value)""",
    ),
]

MEMBERS = [
    (
        "page_rows",
        """  SELECT page_id, url, fetched_at,
         regexp_matches(html, '(?i)<table\\b') AS has_table,
         regexp_extract_all(regexp_extract(html, '(?is)<table\\b.*?</table\\s*>'),
                            '(?is)<tr\\b.*?</tr\\s*>') AS r
  FROM member_pages""",
    ),
    (
        "page_header",
        f"""  SELECT page_id, url, fetched_at, has_table, r,
         coalesce(list_position(list_transform({_CELLS.format(row="r[1]")}, lambda x: {_CLEAN.format(x="x")}),
                                'Symbol'), 0) AS pos
  FROM page_rows""",
    ),
    (
        "page_cells",
        f"""  SELECT page_id, {_CLEAN.format(x=_CELLS.format(row="body") + "[pos]")} AS ticker
  FROM (SELECT page_id, pos, unnest(r[2:]) AS body FROM page_header WHERE has_table AND pos > 0)""",
    ),
    (
        "symbols",
        """  SELECT DISTINCT page_id, ticker FROM page_cells WHERE ticker IS NOT NULL AND ticker <> ''""",
    ),
    (
        "latest_pages",
        """  SELECT page_id, url FROM (
    SELECT page_id, url, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM member_pages) WHERE rn = 1""",
    ),
    (
        "universe",
        """  SELECT s.ticker, count(*) AS n_lists FROM symbols s JOIN latest_pages l USING (page_id)
  WHERE NOT contains(s.ticker, '.B') GROUP BY s.ticker""",
    ),
]

PANEL = CLOSES + MEMBERS + [
    (
        "uprices",
        """  SELECT c.* FROM closes c
  WHERE c.ticker IN (SELECT ticker FROM universe)
    AND c.date >= DATE '2000-01-01' AND c.date < DATE '2025-10-21'""",
    ),
    ("calendar", "  SELECT DISTINCT date FROM uprices"),
    (
        "kept",
        "  SELECT ticker FROM uprices GROUP BY ticker HAVING count(*) >= 100",
    ),
    (
        "panel",
        """  SELECT k.ticker, c.date, p.close
  FROM kept k CROSS JOIN calendar c
  LEFT JOIN uprices p ON p.ticker = k.ticker AND p.date = c.date""",
    ),
    (
        "filled",
        """  SELECT ticker, date, close,
         last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
  FROM panel""",
    ),
]

FEATURES = PANEL + [
    (
        "lagged",
        """  SELECT ticker, date, p, close,
         lag(p, 1) OVER w AS p1, lag(p, 2) OVER w AS p2, lead(p, 1) OVER w AS n1,
         lag(close, 1) OVER w AS c1, lead(close, 1) OVER w AS cn1
  FROM filled WINDOW w AS (PARTITION BY ticker ORDER BY date)""",
    ),
    (
        "allret",
        """  SELECT ticker, date,
         CASE WHEN p1 <> 0 THEN p / p1 - 1 END AS ret_1d,
         CASE WHEN p2 <> 0 THEN p / p2 - 1 END AS ret_2d,
         CASE WHEN p <> 0 THEN n1 / p - 1 END AS fwd_ret_1d,
         CASE WHEN c1 <> 0 THEN close / c1 - 1 END AS uret_1d,
         CASE WHEN close <> 0 THEN cn1 / close - 1 END AS ufwd_ret_1d
  FROM lagged""",
    ),
    (
        "feat",
        """  SELECT ticker, date, ret_1d, fwd_ret_1d FROM allret
  WHERE ret_1d IS NOT NULL AND fwd_ret_1d IS NOT NULL""",
    ),
]


def _signed(window: int, src: str = "feat", prefix: str = "") -> list[tuple[str, str]]:
    """Signed rolling means through per-sign sequence numbers and a range join."""
    return [
        (
            f"{prefix}seq",
            f"""  SELECT f.*,
         count(CASE WHEN ret_1d > 0 THEN 1 END) OVER run AS kp,
         count(CASE WHEN ret_1d < 0 THEN 1 END) OVER run AS kn
  FROM {src} f
  WINDOW run AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""",
        ),
        (
            f"{prefix}ups",
            f"""  SELECT ticker, ret_1d, row_number() OVER (PARTITION BY ticker ORDER BY date) AS k
  FROM {src} WHERE ret_1d > 0""",
        ),
        (
            f"{prefix}downs",
            f"""  SELECT ticker, ret_1d, row_number() OVER (PARTITION BY ticker ORDER BY date) AS k
  FROM {src} WHERE ret_1d < 0""",
        ),
        (
            f"{prefix}gains",
            f"""  SELECT s.ticker, s.date, avg(u.ret_1d) AS gain
  FROM {prefix}seq s JOIN {prefix}ups u
    ON u.ticker = s.ticker AND u.k BETWEEN s.kp - {window - 1} AND s.kp
  WHERE s.kp >= {window} GROUP BY s.ticker, s.date""",
        ),
        (
            f"{prefix}losses",
            f"""  SELECT s.ticker, s.date, avg(d.ret_1d) AS loss
  FROM {prefix}seq s JOIN {prefix}downs d
    ON d.ticker = s.ticker AND d.k BETWEEN s.kn - {window - 1} AND s.kn
  WHERE s.kn >= {window} GROUP BY s.ticker, s.date""",
        ),
        (
            f"{prefix}signed",
            f"""  SELECT s.ticker, s.date, s.ret_1d, s.fwd_ret_1d, g.gain, l.loss,
         100 - 100 / (1 + g.gain / abs(l.loss)) AS rsi
  FROM {prefix}seq s
  LEFT JOIN {prefix}gains g ON g.ticker = s.ticker AND g.date = s.date
  LEFT JOIN {prefix}losses l ON l.ticker = s.ticker AND l.date = s.date""",
        ),
    ]


RSI = FEATURES + _signed(14) + [
    ("rsi", "  SELECT ticker, date, ret_1d, fwd_ret_1d, rsi FROM signed"),
]

BENCH = FEATURES + [
    ("daily", "  SELECT date, avg(fwd_ret_1d) AS ret, count(*) AS n_tickers FROM feat GROUP BY date"),
    (
        "curve",
        """  SELECT date, ret, product(1 + ret) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS growth,
         row_number() OVER (ORDER BY date) AS rn
  FROM daily""",
    ),
]


def _metrics(src: str, keys: str) -> str:
    """Metrics per key over a curve table with ``ret``, ``growth`` and ``rn``."""
    k = f"{keys}, " if keys else ""
    group = f"GROUP BY {keys}" if keys else ""
    return f"""  SELECT {k}count(*) AS n_days,
         max(CASE WHEN rn = 2 THEN growth END) AS g2,
         arg_max(growth, date) AS final_growth,
         avg(ret) AS mean_ret, stddev_samp(ret) AS sd_ret
  FROM {src} {group}"""


def _metric_cols(keys: str) -> str:
    k = f"{keys}, " if keys else ""
    return f"""SELECT {k}n_days, final_growth,
       CASE WHEN n_days >= 2 AND g2 <> 0 THEN (pow(final_growth / g2, 252.0 / n_days) - 1) * 100 END AS cagr_pct,
       (pow(final_growth, 252.0 / n_days) - 1) * 100 AS cagr_full_pct,
       mean_ret * 252 AS annual_return,
       sd_ret * sqrt(252) AS annual_vol,
       CASE WHEN n_days >= 2 AND sd_ret > 0 THEN (mean_ret * 252) / (sd_ret * sqrt(252)) END AS sharpe"""


STRATEGY = RSI + [
    (
        "sdaily",
        """  SELECT date, avg(fwd_ret_1d) AS bench,
         avg(fwd_ret_1d * CASE WHEN rsi < 30 THEN 1 ELSE 0 END) AS strat
  FROM rsi GROUP BY date""",
    ),
    (
        "slong",
        """  SELECT 'benchmark' AS series, date, bench AS ret FROM sdaily
  UNION ALL SELECT 'rsi14_below30' AS series, date, strat AS ret FROM sdaily""",
    ),
    (
        "scurve",
        """  SELECT series, date, ret,
         product(1 + ret) OVER (PARTITION BY series ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS growth,
         row_number() OVER (PARTITION BY series ORDER BY date) AS rn
  FROM slong""",
    ),
    ("smetrics", _metrics("scurve", "series")),
]


def _grid() -> list[tuple[str, str]]:
    parts = []
    for w in (7, 14, 21, 28):
        parts += _signed(w, "feat", f"w{w}")
    rows = " UNION ALL ".join(
        f"SELECT {w} AS rsi_window, ticker, date, fwd_ret_1d, rsi FROM w{w}signed" for w in (7, 14, 21, 28)
    )
    return (
        FEATURES
        + parts
        + [
            ("grid_rsi", "  " + rows),
            (
                "grid_daily",
                """  SELECT s.strategy_id, g.date,
         avg(g.fwd_ret_1d * CASE WHEN s.buy_below IS NOT NULL AND NOT isnan(s.buy_below)
                                      AND g.rsi < s.buy_below THEN 1 ELSE 0 END) AS ret
  FROM strategy_specs s JOIN grid_rsi g ON g.rsi_window = s.rsi_window
  GROUP BY s.strategy_id, g.date""",
            ),
            (
                "grid_curve",
                """  SELECT strategy_id, date, ret,
         product(1 + ret) OVER (PARTITION BY strategy_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS growth,
         row_number() OVER (PARTITION BY strategy_id ORDER BY date) AS rn
  FROM grid_daily""",
            ),
            ("grid_metrics", _metrics("grid_curve", "strategy_id")),
        ]
    )


GRID = _grid()

_PANEL_SQL = _with(PANEL, "SELECT ticker, date, close FROM panel")

ORACLES: dict[str, str] = {
    "current_closes": _with(CLOSES, "SELECT ticker, date, close FROM closes"),
    "ticker_observation_counts": _with(
        CLOSES,
        "SELECT ticker, count(*) AS n_obs, min(date) AS first_date, max(date) AS last_date FROM closes GROUP BY ticker",
    ),
    "member_symbols": _with(MEMBERS, "SELECT page_id, ticker FROM symbols"),
    "current_universe": _with(MEMBERS, "SELECT ticker, n_lists FROM universe"),
    "member_page_validation": _with(
        MEMBERS,
        """SELECT h.page_id, h.url,
       CASE WHEN NOT h.has_table THEN 'no_table' WHEN h.pos = 0 THEN 'no_symbol_column' ELSE 'ok' END AS status,
       (SELECT count(*) FROM symbols s WHERE s.page_id = h.page_id) AS n_symbols,
       (SELECT count(*) FROM symbols s WHERE s.page_id = h.page_id AND contains(s.ticker, '.B')) AS n_share_class,
       h.page_id IN (SELECT page_id FROM latest_pages) AS is_latest
FROM page_header h""",
    ),
    "membership_changes": _with(
        MEMBERS
        + [
            (
                "ordered",
                """  SELECT url, page_id, fetched_at,
         lag(page_id) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS prev_id
  FROM member_pages""",
            )
        ],
        """SELECT o.url, o.page_id, o.fetched_at, s.ticker, 'added' AS change
FROM ordered o JOIN symbols s ON s.page_id = o.page_id
WHERE o.prev_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM symbols p WHERE p.page_id = o.prev_id AND p.ticker = s.ticker)
UNION ALL
SELECT o.url, o.page_id, o.fetched_at, p.ticker, 'removed' AS change
FROM ordered o JOIN symbols p ON p.page_id = o.prev_id
WHERE NOT EXISTS (SELECT 1 FROM symbols s WHERE s.page_id = o.page_id AND s.ticker = p.ticker)""",
    ),
    "universe_close_history": _PANEL_SQL,
    "trading_calendar": _with(PANEL, "SELECT date, count(DISTINCT ticker) AS n_priced FROM uprices GROUP BY date"),
    "dense_tickers": _with(
        PANEL, "SELECT ticker, count(*) AS n_obs FROM uprices GROUP BY ticker HAVING count(*) >= 100"
    ),
    "aligned_close_panel": _with(
        CLOSES
        + [
            ("all_tickers", "  SELECT DISTINCT ticker FROM closes"),
            ("all_dates", "  SELECT DISTINCT date FROM closes"),
        ],
        """SELECT t.ticker, d.date, c.close FROM all_tickers t CROSS JOIN all_dates d
LEFT JOIN closes c ON c.ticker = t.ticker AND c.date = d.date""",
    ),
    "filled_close_panel": _with(
        PANEL,
        """SELECT ticker, date, close, p AS filled_close, (close IS NULL AND p IS NOT NULL) AS is_filled
FROM filled""",
    ),
    "panel_coverage": _with(
        PANEL
        + [
            (
                "spans",
                """  SELECT ticker, min(CASE WHEN close IS NOT NULL THEN date END) AS first_date,
         max(CASE WHEN close IS NOT NULL THEN date END) AS last_date, count(close) AS n_obs
  FROM panel GROUP BY ticker""",
            )
        ],
        """SELECT s.ticker, s.first_date, s.last_date, s.n_obs,
       (SELECT count(*) FROM calendar c WHERE c.date BETWEEN s.first_date AND s.last_date) - s.n_obs AS n_gaps,
       s.last_date = (SELECT max(date) FROM calendar) AS trails_end
FROM spans s WHERE s.n_obs > 0""",
    ),
    "return_features": _with(FEATURES, "SELECT ticker, date, ret_1d, fwd_ret_1d FROM feat"),
    "return_features_two_lookbacks": _with(
        FEATURES,
        """SELECT ticker, date, fwd_ret_1d, ret_1d, ret_2d FROM allret
WHERE fwd_ret_1d IS NOT NULL AND ret_1d IS NOT NULL AND ret_2d IS NOT NULL""",
    ),
    "return_features_unfilled": _with(
        FEATURES,
        """SELECT ticker, date, uret_1d AS ret_1d, ufwd_ret_1d AS fwd_ret_1d FROM allret
WHERE uret_1d IS NOT NULL AND ufwd_ret_1d IS NOT NULL""",
    ),
    "forward_return_labels": _with(FEATURES, "SELECT ticker, date, fwd_ret_1d FROM allret"),
    "merged_lookback_features": _with(
        FEATURES,
        "SELECT ticker, date, ret_1d, ret_2d FROM allret WHERE ret_1d IS NOT NULL OR ret_2d IS NOT NULL",
    ),
    "single_ticker_returns": _with(
        FEATURES, "SELECT date, ret_1d FROM feat WHERE ticker = (SELECT min(ticker) FROM feat)"
    ),
    "panel_head": _with(
        FEATURES,
        """SELECT CAST(row_number() OVER (ORDER BY ticker, date) AS INTEGER) AS rn, ticker, date, ret_1d, fwd_ret_1d
FROM feat ORDER BY ticker, date LIMIT 5""",
    ),
    "signed_rolling_means": _with(FEATURES + _signed(14), "SELECT ticker, date, ret_1d, gain, loss FROM signed"),
    "rsi_feature_table": _with(RSI, "SELECT * FROM rsi"),
    "equal_weight_daily_returns": _with(BENCH, "SELECT date, ret, n_tickers FROM daily"),
    "benchmark_growth_curve": _with(BENCH, "SELECT date, ret, growth FROM curve"),
    "benchmark_yearly_returns": _with(
        BENCH,
        """SELECT CAST(year(date) AS INTEGER) AS year, (product(1 + ret) - 1) * 100 AS return_pct, count(*) AS n_days
FROM daily GROUP BY 1""",
    ),
    "benchmark_ytd_returns": _with(
        BENCH,
        """SELECT date, (product(1 + ret) OVER (PARTITION BY year(date) ORDER BY date
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1) * 100 AS ytd_pct
FROM daily""",
    ),
    "series_endpoints": _with(
        BENCH,
        """SELECT 'benchmark' AS series, count(*) AS n_days, max(CASE WHEN rn = 2 THEN growth END) AS second_growth,
       arg_max(growth, date) AS last_growth FROM curve""",
    ),
    "benchmark_report": _with(
        BENCH + [("m", _metrics("curve", ""))], _metric_cols("'benchmark' AS series") + " FROM m"
    ),
    "ticker_buy_hold_metrics": _with(
        FEATURES
        + [
            (
                "tcurve",
                """  SELECT ticker, date, fwd_ret_1d AS ret,
         product(1 + fwd_ret_1d) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS growth,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn
  FROM feat""",
            ),
            ("tm", _metrics("tcurve", "ticker")),
        ],
        _metric_cols("ticker") + " FROM tm",
    ),
    "ticker_yearly_returns": _with(
        FEATURES,
        """SELECT ticker, CAST(year(date) AS INTEGER) AS year, (product(1 + fwd_ret_1d) - 1) * 100 AS return_pct,
       count(*) AS n_days
FROM feat GROUP BY 1, 2""",
    ),
    "threshold_positions": _with(
        RSI, "SELECT ticker, date, rsi, CAST(CASE WHEN rsi < 30 THEN 1 ELSE 0 END AS INTEGER) AS position FROM rsi"
    ),
    "position_returns": _with(
        RSI,
        """SELECT ticker, date, CAST(CASE WHEN rsi < 30 THEN 1 ELSE 0 END AS INTEGER) AS position,
       fwd_ret_1d * CASE WHEN rsi < 30 THEN 1 ELSE 0 END AS strategy_ret FROM rsi""",
    ),
    "rsi_strategy_backtest": _with(STRATEGY, _metric_cols("series") + " FROM smetrics"),
    "strategy_vs_benchmark_curve": _with(
        STRATEGY,
        """SELECT b.date, b.growth AS benchmark_growth, s.growth AS strategy_growth
FROM scurve b LEFT JOIN scurve s ON s.date = b.date AND s.series = 'rsi14_below30'
WHERE b.series = 'benchmark'""",
    ),
    "yearly_returns_side_by_side": _with(
        STRATEGY,
        """SELECT CAST(year(date) AS INTEGER) AS year, (product(1 + bench) - 1) * 100 AS benchmark_pct,
       (product(1 + strat) - 1) * 100 AS strategy_pct FROM sdaily GROUP BY 1""",
    ),
    "strategy_drawdowns": _with(
        STRATEGY
        + [
            (
                "sdd",
                """  SELECT series, date,
         growth / greatest(1.0, max(growth) OVER (PARTITION BY series ORDER BY date
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1 AS dd
  FROM scurve""",
            ),
            ("sworst", "  SELECT series, count(*) AS n_days, min(dd) AS mdd FROM sdd GROUP BY series"),
            (
                "strough",
                """  SELECT w.series, w.n_days, w.mdd, min(d.date) AS trough_date
  FROM sworst w JOIN sdd d ON d.series = w.series AND d.dd = w.mdd
  GROUP BY w.series, w.n_days, w.mdd""",
            ),
        ],
        """SELECT t.series, t.n_days, t.mdd * 100 AS max_drawdown_pct,
       (SELECT max(d.date) FROM sdd d WHERE d.series = t.series AND d.dd = 0 AND d.date <= t.trough_date) AS peak_date,
       t.trough_date
FROM strough t""",
    ),
    "strategy_turnover": _with(
        RSI
        + [
            (
                "tpos",
                """  SELECT ticker, date, CASE WHEN rsi < 30 THEN 1 ELSE 0 END AS p,
         coalesce(lag(CASE WHEN rsi < 30 THEN 1 ELSE 0 END) OVER (PARTITION BY ticker ORDER BY date), 0) AS q
  FROM rsi""",
            )
        ],
        """SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS n_rows, sum(p) AS n_held,
       sum(CASE WHEN p > q THEN 1 ELSE 0 END) AS n_entries, sum(CASE WHEN p < q THEN 1 ELSE 0 END) AS n_exits,
       (sum(CASE WHEN p > q THEN 1 ELSE 0 END) + sum(CASE WHEN p < q THEN 1 ELSE 0 END)) / count(*) AS turnover
FROM tpos GROUP BY 1""",
    ),
    "strategy_grid_backtest": _with(
        GRID + [("gm", _metrics("grid_curve", "strategy_id"))],
        _metric_cols("g.strategy_id, s.name") + " FROM gm g JOIN strategy_specs s ON s.strategy_id = g.strategy_id",
    ),
    "strategy_grid_drawdowns": _with(
        GRID
        + [
            (
                "gdd",
                """  SELECT strategy_id, date,
         growth / greatest(1.0, max(growth) OVER (PARTITION BY strategy_id ORDER BY date
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1 AS dd
  FROM grid_curve""",
            ),
            ("gworst", "  SELECT strategy_id, count(*) AS n_days, min(dd) AS mdd FROM gdd GROUP BY strategy_id"),
            (
                "gtrough",
                """  SELECT w.strategy_id, w.n_days, w.mdd, min(d.date) AS trough_date
  FROM gworst w JOIN gdd d ON d.strategy_id = w.strategy_id AND d.dd = w.mdd
  GROUP BY w.strategy_id, w.n_days, w.mdd""",
            ),
        ],
        """SELECT t.strategy_id, s.name, t.n_days, t.mdd * 100 AS max_drawdown_pct,
       (SELECT max(d.date) FROM gdd d
        WHERE d.strategy_id = t.strategy_id AND d.dd = 0 AND d.date <= t.trough_date) AS peak_date,
       t.trough_date
FROM gtrough t JOIN strategy_specs s ON s.strategy_id = t.strategy_id""",
    ),
    "strategy_grid_yearly_returns": _with(
        GRID,
        """SELECT strategy_id, CAST(year(date) AS INTEGER) AS year, (product(1 + ret) - 1) * 100 AS return_pct
FROM grid_daily GROUP BY 1, 2""",
    ),
    "rsi_return_pairs": _with(
        RSI, "SELECT ticker, date, rsi, fwd_ret_1d FROM rsi WHERE rsi IS NOT NULL AND fwd_ret_1d IS NOT NULL"
    ),
    "rsi_return_correlation": _with(
        RSI + [("paired", "  SELECT rsi, fwd_ret_1d FROM rsi WHERE rsi IS NOT NULL AND fwd_ret_1d IS NOT NULL")],
        """SELECT 'rsi' AS col_a, 'rsi' AS col_b,
       CASE WHEN count(rsi) >= 2 AND stddev_samp(rsi) > 0 THEN 1.0 END AS corr FROM rsi
UNION ALL
SELECT 'fwd_ret_1d', 'fwd_ret_1d',
       CASE WHEN count(fwd_ret_1d) >= 2 AND stddev_samp(fwd_ret_1d) > 0 THEN 1.0 END FROM rsi
UNION ALL
SELECT 'rsi', 'fwd_ret_1d',
       CASE WHEN count(*) >= 2 AND stddev_samp(rsi) > 0 AND stddev_samp(fwd_ret_1d) > 0
            THEN corr(rsi, fwd_ret_1d) END FROM paired
UNION ALL
SELECT 'fwd_ret_1d', 'rsi',
       CASE WHEN count(*) >= 2 AND stddev_samp(rsi) > 0 AND stddev_samp(fwd_ret_1d) > 0
            THEN corr(fwd_ret_1d, rsi) END FROM paired""",
    ),
    "rsi_buckets": _with(
        RSI,
        """SELECT ticker, date, rsi, fwd_ret_1d,
       CAST(CASE WHEN rsi >= 0 AND rsi <= 30 THEN 0 WHEN rsi > 30 AND rsi <= 70 THEN 1
                 WHEN rsi > 70 AND rsi <= 100 THEN 2 END AS INTEGER) AS bucket
FROM rsi""",
    ),
    "rsi_bucket_mean_return": _with(
        RSI,
        """SELECT CAST(CASE WHEN rsi <= 30 THEN 0 WHEN rsi <= 70 THEN 1 ELSE 2 END AS INTEGER) AS bucket,
       avg(fwd_ret_1d) AS mean_fwd_ret, count(*) AS n_rows
FROM rsi WHERE rsi >= 0 AND rsi <= 100 GROUP BY 1""",
    ),
    "bucket_return_by_year": _with(
        RSI,
        """SELECT CAST(year(date) AS INTEGER) AS year,
       CAST(CASE WHEN rsi <= 30 THEN 0 WHEN rsi <= 70 THEN 1 ELSE 2 END AS INTEGER) AS bucket,
       avg(fwd_ret_1d) AS mean_fwd_ret, count(*) AS n_rows
FROM rsi WHERE rsi >= 0 AND rsi <= 100 GROUP BY 1, 2""",
    ),
    "oversold_rows": _with(RSI, "SELECT ticker, date, ret_1d, fwd_ret_1d, rsi FROM rsi WHERE rsi < 30"),
    "oversold_describe": _with(
        RSI + [("os", "  SELECT * FROM rsi WHERE rsi < 30")],
        " UNION ALL ".join(
            f"""SELECT '{c}' AS "column", count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS min,
       quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75,
       max({c}) AS max FROM os"""
            for c in ("ret_1d", "fwd_ret_1d", "rsi")
        ),
    ),
    "daily_rsi_breadth": _with(
        RSI,
        """SELECT date, count(*) AS n_rows, count(rsi) AS n_with_rsi,
       count(CASE WHEN rsi < 30 THEN 1 END) AS n_oversold, count(CASE WHEN rsi > 70 THEN 1 END) AS n_overbought
FROM rsi GROUP BY date""",
    ),
    "oversold_entries": _with(
        RSI
        + [
            (
                "prev",
                "  SELECT *, lag(rsi) OVER (PARTITION BY ticker ORDER BY date) AS prev_rsi FROM rsi",
            )
        ],
        """SELECT ticker, date, rsi, fwd_ret_1d FROM prev
WHERE rsi < 30 AND (prev_rsi IS NULL OR prev_rsi >= 30)""",
    ),
    "rsi_return_correlation_by_ticker": _with(
        RSI,
        """SELECT ticker, count(CASE WHEN rsi IS NOT NULL AND fwd_ret_1d IS NOT NULL THEN 1 END) AS n,
       CASE WHEN stddev_samp(CASE WHEN fwd_ret_1d IS NOT NULL THEN rsi END) > 0
             AND stddev_samp(CASE WHEN rsi IS NOT NULL THEN fwd_ret_1d END) > 0
            THEN corr(rsi, fwd_ret_1d) END AS corr
FROM rsi GROUP BY ticker""",
    ),
    "rsi_return_regression": _with(
        RSI + [("xy", "  SELECT rsi AS x, fwd_ret_1d AS y FROM rsi WHERE rsi IS NOT NULL AND fwd_ret_1d IS NOT NULL")],
        """SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN power(corr(x, y), 2) END AS r2
FROM xy""",
    ),
    "rsi_histogram": _with(
        RSI
        + [
            (
                "rng",
                """  SELECT CASE WHEN min(rsi) = max(rsi) THEN min(rsi) - 0.5 ELSE min(rsi) END AS lo,
         CASE WHEN min(rsi) = max(rsi) THEN max(rsi) + 0.5 ELSE max(rsi) END AS hi
  FROM rsi WHERE rsi IS NOT NULL""",
            ),
            (
                "edges",
                """  SELECT b.i AS bin, r.lo + b.i * ((r.hi - r.lo) / 50) AS lower,
         CASE WHEN b.i = 49 THEN r.hi ELSE r.lo + (b.i + 1) * ((r.hi - r.lo) / 50) END AS upper
  FROM rng r, range(50) b(i) WHERE r.lo IS NOT NULL""",
            ),
        ],
        """SELECT CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper,
       (SELECT count(*) FROM rsi x WHERE x.rsi >= e.lower AND (x.rsi < e.upper OR (e.bin = 49 AND x.rsi <= e.upper))) AS n
FROM edges e""",
    ),
    "bar_quality_report": """WITH delivered AS (
  SELECT DISTINCT ticker, trade_date, field, batch_id, received_at,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM bars),
copies AS (
  SELECT ticker, trade_date, field, count(*) AS n_rows FROM bars GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, trade_date, field ORDER BY received_at DESC, batch_id DESC) AS rn
  FROM delivered),
cells AS (
  SELECT d.ticker, d.trade_date, d.field, c.n_rows, count(*) AS n_distinct,
         count(DISTINCT coalesce(CAST(d.value AS VARCHAR), 'missing')) AS n_values,
         max(CASE WHEN d.rn = 1 THEN coalesce(CAST(d.value AS VARCHAR), 'missing') END) AS cur,
         count(CASE WHEN CAST(d.received_at AS DATE) - d.trade_date > 1 THEN 1 END) AS n_late
  FROM ranked d JOIN copies c USING (ticker, trade_date, field)
  GROUP BY d.ticker, d.trade_date, d.field, c.n_rows)
SELECT ticker, sum(n_rows) AS n_rows, sum(n_rows) - sum(n_distinct) AS n_repeats, count(*) AS n_cells,
       count(CASE WHEN n_values >= 2 THEN 1 END) AS n_revised, count(CASE WHEN cur = 'missing' THEN 1 END) AS n_missing,
       count(CASE WHEN field = 'Close' AND cur <> 'missing' AND CAST(cur AS DOUBLE) = 0 THEN 1 END) AS n_zero_close,
       sum(n_late) AS n_late, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM cells GROUP BY ticker
""",
    "bars_ingest": """WITH ranked AS (
  SELECT ticker, trade_date, field, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, batch_id, received_at,
         row_number() OVER (PARTITION BY ticker, trade_date, field ORDER BY received_at DESC, batch_id DESC) AS rn
  FROM bars),
deliveries AS (
  SELECT ticker, trade_date, field, count(DISTINCT batch_id) AS n_deliveries FROM bars GROUP BY ALL)
SELECT r.ticker, r.trade_date, r.field, r.value, r.batch_id, r.received_at, d.n_deliveries
FROM ranked r JOIN deliveries d USING (ticker, trade_date, field)
WHERE r.rn = 1 AND r.value IS NOT NULL AND NOT isinf(r.value) AND r.value >= 0
""",
}
ORACLES["research_refresh"] = ORACLES["rsi_strategy_backtest"]

# Request dates: ISO strings or the default; tickers trimmed, upper-cased, sorted.
REQUESTS = [
    (
        "req_parsed",
        """  SELECT request_id,
         CASE WHEN start_date IS NULL THEN DATE '2025-10-01'
              WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s,
         CASE WHEN end_date IS NULL THEN DATE '2025-10-24'
              WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS e,
         CASE WHEN tickers IS NOT NULL THEN list_sort(list_distinct(list_filter(
              list_transform(tickers, lambda t: upper(regexp_replace(t, '^\\s+|\\s+$', '', 'g'))),
              lambda t: t IS NOT NULL AND t <> ''))) END AS tk
  FROM price_requests""",
    ),
    (
        "validated",
        """  SELECT request_id,
         CASE WHEN s IS NULL OR e IS NULL THEN 'bad_date' WHEN s >= e THEN 'empty_range' ELSE 'ok' END AS status,
         CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN s END AS s,
         CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN e END AS e,
         tk
  FROM req_parsed""",
    ),
]

ORACLES["price_request_validation"] = _with(
    REQUESTS
    + [
        ("named", "  SELECT request_id, unnest(tk) AS ticker FROM validated WHERE tk IS NOT NULL"),
        (
            "unknown",
            """  SELECT request_id, count(*) AS n FROM named
  WHERE ticker NOT IN (SELECT DISTINCT ticker FROM bars) GROUP BY request_id""",
        ),
    ],
    """SELECT v.request_id, v.status, v.s AS start, v.e AS "end", v.tk AS tickers,
       CAST(coalesce(u.n, 0) AS INTEGER) AS n_unknown
FROM validated v LEFT JOIN unknown u ON u.request_id = v.request_id""",
)

ORACLES["price_request_histories"] = _with(
    CLOSES
    + MEMBERS
    + REQUESTS
    + [
        ("req", "  SELECT request_id, s, e, tk FROM validated WHERE status = 'ok'"),
        (
            "req_t",
            """  SELECT request_id, s, e, unnest(tk) AS ticker FROM req WHERE tk IS NOT NULL
  UNION ALL
  SELECT r.request_id, r.s, r.e, u.ticker FROM req r CROSS JOIN universe u WHERE r.tk IS NULL""",
        ),
        (
            "px",
            """  SELECT t.request_id, c.ticker, c.date, c.close
  FROM req_t t JOIN closes c ON c.ticker = t.ticker AND c.date >= t.s AND c.date < t.e""",
        ),
        ("rcal", "  SELECT DISTINCT request_id, date FROM px"),
        ("rtk", "  SELECT DISTINCT request_id, ticker FROM px"),
    ],
    """SELECT k.request_id, k.ticker, c.date, p.close
FROM rtk k JOIN rcal c ON c.request_id = k.request_id
LEFT JOIN px p ON p.request_id = k.request_id AND p.ticker = k.ticker AND p.date = c.date""",
)

ORACLES["ticker_close_history"] = _with(
    CLOSES
    + MEMBERS
    + [
        (
            "hpx",
            """  SELECT ticker, date, close FROM closes
  WHERE ticker IN (SELECT ticker FROM universe) AND date >= DATE '2025-10-01' AND date < DATE '2025-10-24'""",
        ),
        ("hcal", "  SELECT DISTINCT date FROM hpx"),
        ("htk", "  SELECT DISTINCT ticker FROM hpx"),
    ],
    """SELECT t.ticker, c.date, p.close FROM htk t CROSS JOIN hcal c
LEFT JOIN hpx p ON p.ticker = t.ticker AND p.date = c.date""",
)


def oracle_queries() -> dict[str, str]:
    """Map of query name to its DuckDB statement."""
    return dict(ORACLES)
