"""Signal study: distribution, pairing, correlation, bands and summaries.

All statistics are single aggregates with partial (map-side) combination:
moments for correlation and regression, counts per bin or band, and
mergeable quantile sketches for approximate quartiles. Only scalars or a
fixed number of rows (one per bin, band or column) reach the driver or a
single task; exact quartiles sort just the values close to them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import fixed_bins, pearson


def complete_pairs(df: DataFrame, x: str, y: str, keys: Sequence[str] = ("ticker", "date")) -> DataFrame:
    """Rows where both ``x`` and ``y`` are present: ``(keys..., x, y)``."""
    return df.select(*keys, x, y).dropna(how="any", subset=[x, y])


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram over the observed range: ``(bin, lower, upper, n)``.

    Edges are ``lo + i * (hi - lo) / bins`` with the last edge exactly ``hi``;
    bins are left-closed and the last also holds ``hi``. A constant column is
    widened by 0.5 each way. All bins are returned, empty ones with 0; no
    values give no rows. The range is one scalar aggregate read on the driver.
    """
    x = F.col(column)
    values = df.select(x.alias("x")).filter(F.col("x").isNotNull() & ~F.isnan("x"))
    lo, hi = values.agg(F.min("x"), F.max("x")).first()
    spark = df.sparkSession
    schema = "bin int, lower double, upper double, n bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    step = (hi - lo) / bins

    def edge(i: F.Column) -> F.Column:
        return F.when(i >= bins, F.lit(hi)).otherwise(i.cast("double") * F.lit(step) + F.lit(lo))

    guess = F.least(F.greatest(F.floor((F.col("x") - lo) / step).cast("int"), F.lit(0)), F.lit(bins - 1))
    first = values.select("x", guess.alias("k"))
    # Correct a guess off by one through rounding, against the stated edges.
    lowered = F.when(F.col("x") < edge(F.col("k")), F.col("k") - 1).otherwise(F.col("k"))
    second = first.select("x", lowered.alias("k"))
    raised = F.when(
        (F.col("x") >= edge(F.col("k") + 1)) & (F.col("k") < bins - 1), F.col("k") + 1
    ).otherwise(F.col("k"))
    counts = second.select(raised.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        frame.join(counts, "bin", "left")
        .select(
            "bin",
            edge(F.col("bin")).alias("lower"),
            edge(F.col("bin") + 1).alias("upper"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson matrix, one row per ordered pair."""
    columns = list(columns)
    pairs = [(a, b) for a in columns for b in columns]
    agg = df.agg(*[pearson(a, b).alias(f"c{i}") for i, (a, b) in enumerate(pairs)])
    stacked = [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"c{i}").alias("corr"))
        for i, (a, b) in enumerate(pairs)
    ]
    return agg.select(F.explode(F.array(*stacked)).alias("p")).select("p.*")


def correlation_by(df: DataFrame, x: str, y: str, keys: Sequence[str]) -> DataFrame:
    """Per group: complete-pair count ``n`` and Pearson ``corr``."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    return df.groupBy(*keys).agg(
        F.sum(F.when(both, 1).otherwise(0)).cast("bigint").alias("n"),
        pearson(x, y).alias("corr"),
    )


def regression(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` over complete pairs.

    ``slope = cov(x, y) / var(x)``, ``intercept = mean(y) - slope * mean(x)``,
    ``r2`` the squared correlation; NULL when ``n < 2`` or ``x`` is constant,
    and ``r2`` also when ``y`` is constant.
    """
    pairs = df.select(x, y).dropna(how="any")
    agg = pairs.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.covar_samp(x, y).alias("cov"),
        F.var_samp(x).alias("var_x"),
        F.var_samp(y).alias("var_y"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
    )
    slope = F.when((F.col("n") >= 2) & (F.col("var_x") > 0), F.col("cov") / F.col("var_x"))
    r2 = F.when(
        (F.col("n") >= 2) & (F.col("var_x") > 0) & (F.col("var_y") > 0),
        F.col("cov") * F.col("cov") / (F.col("var_x") * F.col("var_y")),
    )
    return agg.select(
        "n",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        r2.alias("r2"),
    )


def bucket_means(
    df: DataFrame, bucket: str, target: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Mean target and row count per bucket (NULL bucket dropped)."""
    return (
        df.filter(F.col(bucket).isNotNull())
        .groupBy(*keys, bucket)
        .agg(F.avg(target).alias(f"mean_{target.replace('_1d', '')}"), F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    )


def _per_column(df: DataFrame, columns: Sequence[str], stats) -> DataFrame:
    """One aggregate over all columns, then one output row per column."""
    aggs = []
    for i, c in enumerate(columns):
        for name, fn in stats:
            aggs.append(fn(F.col(c)).alias(f"{name}{i}"))
    row = df.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("column"), *[F.col(f"{name}{i}").alias(name) for name, _ in stats])
        for i, c in enumerate(columns)
    ]
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def quantiles(df: DataFrame, columns: Sequence[str], shares: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Exact quantiles, one row per column with values: ``column`` and one field per entry of ``shares``.

    The quantile of share ``q`` is the value at 0-based position ``(n - 1) * q``, interpolated between
    neighbours. A sketch cuts each column closely around every quantile, exact counts between the cuts
    tell which stretch holds a position, and only that stretch is sorted. An inexact cut makes a stretch
    longer but never a result wrong. The cuts, two per quantile, are read on the driver.
    """
    around = [min(max(q + side / accuracy, 0.0), 1.0) for q in shares.values() for side in (-2, 2)]
    cuts = df.agg(*[F.percentile_approx(c, around, accuracy).alias(f"c{i}") for i, c in enumerate(columns)]).first()

    def placed(column: str, edges: Sequence[float] | None) -> F.Column:
        x = F.col(column).cast("double")
        stretch = sum([(x > e).cast("int") for e in sorted(set(edges or []))], F.lit(0))
        return F.struct(F.lit(column).alias("column"), stretch.alias("stretch"), x.alias("x"))

    values = df.select(F.inline(F.array(*map(placed, columns, cuts)))).filter(F.col("x").isNotNull())
    whole = Window.partitionBy("column")
    counts = values.groupBy("column", "stretch").agg(F.count(F.lit(1)).alias("n")).select(
        "column", "stretch", "n",
        (F.sum("n").over(whole.orderBy("stretch")) - F.col("n")).alias("before"),
        F.sum("n").over(whole).alias("total"),
    )
    share = F.explode(F.array(*[F.struct(F.lit(k).alias("name"), F.lit(q).alias("q")) for k, q in shares.items()]))
    position = (F.col("total") - 1) * F.col("share.q")
    wanted = (
        counts.withColumn("share", share)
        .withColumn("rank", F.explode(F.array(F.floor(position), F.floor(position) + 1)))
        .withColumn("weight", 1 - F.abs(position - F.col("rank")))
        .filter("weight > 0 AND rank >= before AND rank < before + n")
        .select("column", "stretch", F.col("share.name").alias("name"), (F.col("rank") - F.col("before")).alias("at"), "weight")
    )
    # at most two ranks per quantile and column are wanted
    inside = values.join(F.broadcast(wanted.select("column", "stretch").distinct()), ["column", "stretch"])
    along = Window.partitionBy("column", "stretch").orderBy("x")
    ranked = inside.groupBy("column", "stretch", "x").agg(F.count(F.lit(1)).alias("n")).withColumn("end", F.sum("n").over(along))
    found = ranked.join(F.broadcast(wanted), ["column", "stretch"]).filter("at < end AND at >= end - n")
    return found.groupBy("column").agg(
        *[F.sum(F.when(F.col("name") == k, F.col("weight") * F.col("x"))).alias(k) for k in shares]
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample sd, min, exact interpolated quartiles and max.

    Reads ``df`` several times, so pass a stored table.
    """
    stats = [
        ("n", lambda c: F.count(c).cast("bigint")),
        ("mean", F.avg),
        ("std", F.stddev_samp),
        ("min", F.min),
        ("max", F.max),
    ]
    quartiles = quantiles(df, columns, {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return _per_column(df, columns, stats).join(F.broadcast(quartiles), "column", "left").select(
        "column", "n", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def approx_quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Exact counts and sketch-based quartiles (rank error about 1/accuracy)."""
    stats = [
        ("n", lambda c: F.count(c).cast("bigint")),
        ("p25", lambda c: F.percentile_approx(c, 0.25, accuracy).cast("double")),
        ("p50", lambda c: F.percentile_approx(c, 0.5, accuracy).cast("double")),
        ("p75", lambda c: F.percentile_approx(c, 0.75, accuracy).cast("double")),
    ]
    return _per_column(df, columns, stats)


def breadth(df: DataFrame, signal: str, low: float, high: float) -> DataFrame:
    """Per date: rows, rows with a signal, rows below ``low`` and above ``high``."""
    s = F.col(signal)
    return df.groupBy("date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count(s).cast("bigint").alias("n_with_rsi"),
        F.sum(F.when(s < low, 1).otherwise(0)).cast("bigint").alias("n_oversold"),
        F.sum(F.when(s > high, 1).otherwise(0)).cast("bigint").alias("n_overbought"),
    )


def threshold_entries(df: DataFrame, signal: str, below: float) -> DataFrame:
    """Rows below ``below`` whose ticker's previous row was not below it."""
    w = Window.partitionBy("ticker").orderBy("date")
    prev = F.lag(signal).over(w)
    s = F.col(signal)
    flagged = df.withColumn("_entry", (s < below) & (prev.isNull() | (prev >= below)))
    return flagged.filter("_entry").drop("_entry")


def study_summary(
    table: DataFrame,
    pairs: DataFrame,
    signal: str,
    target: str,
    bins: int,
    edges: Sequence[float],
    below: float,
    columns: Sequence[str],
) -> DataFrame:
    """Histogram, pair count, correlation, band means and screen summary.

    Long form ``(section, label, value)``. ``pairs`` holds the complete pairs
    of ``table``; both are read several times, so pass stored tables.
    """
    hist = histogram(table, signal, bins).select(
        F.lit("histogram").alias("section"),
        F.format_string("bin %02d [%.6f, %.6f)", "bin", "lower", "upper").alias("label"),
        F.col("n").cast("double").alias("value"),
    )
    paired = pairs.agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("pairs").alias("section"), F.lit("n_pairs").alias("label"), "value"
    )
    corr = correlation_matrix(table, [signal, target]).select(
        F.lit("correlation").alias("section"),
        F.concat_ws(" ~ ", "col_a", "col_b").alias("label"),
        F.col("corr").alias("value"),
    )
    banded = table.withColumn("bucket", fixed_bins(signal, edges))
    bands = bucket_means(banded, "bucket", target).select(
        F.lit("bands").alias("section"),
        F.concat(F.lit("bucket "), F.col("bucket").cast("string")).alias("label"),
        F.col(f"mean_{target.replace('_1d', '')}").alias("value"),
    )
    screen = describe(table.filter(F.col(signal) < below), columns)
    stats = [c for c in screen.columns if c != "column"]
    oversold = screen.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.concat_ws(".", F.col("column"), F.lit(s)).alias("label"),
                        F.col(s).cast("double").alias("value"),
                    )
                    for s in stats
                ]
            )
        ).alias("kv")
    ).select(F.lit("oversold").alias("section"), "kv.label", "kv.value")
    return hist.unionByName(paired).unionByName(corr).unionByName(bands).unionByName(oversold)


def daily_shares(df: DataFrame, x: str, y: str, origin: float, edges: Sequence[float]) -> DataFrame:
    """Each date's share of a study of ``x`` and ``y``: sums that add up over dates, and extremes.

    ``origin`` is a typical value of ``x``; sums around it keep their digits. ``bands`` holds count and
    sum of ``y`` for each band of ``x``. Rows without ``x`` are left out.
    """
    dx, band = F.col(x) - origin, fixed_bins(x, edges)
    bands = [F.struct(F.count(F.when(band == b, 1)).alias("n"), F.sum(F.when(band == b, F.col(y)).otherwise(0.0)).alias("total")) for b in range(len(edges) - 1)]
    return df.where(F.col(x).isNotNull()).groupBy("date").agg(
        F.count("*").alias("n"), F.sum(dx).alias("x"), F.sum(y).alias("y"), F.sum(dx * dx).alias("xx"), F.sum(F.col(y) * F.col(y)).alias("yy"),
        F.sum(dx * F.col(y)).alias("xy"), F.struct(F.min(x).alias("x"), F.min(y).alias("y")).alias("low"),
        F.struct(F.max(x).alias("x"), F.max(y).alias("y")).alias("high"), F.array(*bands).alias("bands"),
    )


def rolling_study(shares: DataFrame, dates: int, bands: Sequence[str], least_range: float = 1e-9) -> DataFrame:
    """``(date, n, corr, <band means>...)`` over each date and the ``dates - 1`` before it, from :func:`daily_shares`.

    ``corr`` is NULL with fewer than two rows or when either side varies by less than ``least_range``. The
    window has one row per date, however many rows were studied.
    """
    window = Window.orderBy("date").rowsBetween(1 - dates, 0)
    total = {c: F.sum(c).over(window) for c in ("n", "x", "y", "xx", "yy", "xy")}

    def spread(c: str, a: str, b: str):
        return total[c] - total[a] * total[b] / total["n"]

    def varies(c: str):
        return F.max(f"high.{c}").over(window) - F.min(f"low.{c}").over(window) >= least_range

    corr = F.try_divide(spread("xy", "x", "y"), F.sqrt(spread("xx", "x", "x") * spread("yy", "y", "y")))
    means = [
        F.try_divide(F.sum(F.col("bands")[i]["total"]).over(window), F.sum(F.col("bands")[i]["n"]).over(window)).alias(name) for i, name in enumerate(bands)
    ]
    return shares.where("n > 0").select(
        "date", total["n"].alias("n"), F.when((total["n"] >= 2) & varies("x") & varies("y"), corr).alias("corr"), *means
    )
