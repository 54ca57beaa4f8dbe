"""Scalar column expressions shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Annualisation factor: trading days per year.
TRADING_DAYS = 252


def col_of(c: str | Column) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> Column:
    """Reference a column whose name may contain dots, such as ``BRK.B``."""
    return F.col("`" + name.replace("`", "``") + "`")


def missing_to_null(c: str | Column) -> Column:
    """Map NaN to NULL so that NULL is the only missing marker downstream."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def is_present(c: str | Column) -> Column:
    """True when a double is neither NULL nor NaN."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def simple_return(price: str | Column, base: str | Column) -> Column:
    """``price / base - 1``; NULL when either side is NULL or ``base`` is 0."""
    return F.try_divide(col_of(price), col_of(base)) - F.lit(1.0)


def strip_space(c: str | Column) -> Column:
    """Trim spaces, tabs, line breaks and non-breaking spaces at both ends."""
    return F.regexp_replace(col_of(c), r"^[\s\u00a0]+|[\s\u00a0]+$", "")


def fixed_bins(x: str | Column, edges: Sequence[float] = (0.0, 30.0, 70.0, 100.0)) -> Column:
    """Bin codes for fixed edges, lowest edge included, right edges closed.

    ``[e0, e1]`` is 0, ``(e1, e2]`` is 1 and so on; NULL outside ``[e0, en]``.
    """
    x = col_of(x)
    if len(edges) < 2 or list(edges) != sorted(edges):
        raise ValueError("edges must be at least two ascending values")
    expr = F.when((x >= edges[0]) & (x <= edges[1]), F.lit(0))
    for i in range(1, len(edges) - 1):
        expr = expr.when((x > edges[i]) & (x <= edges[i + 1]), F.lit(i))
    return expr.cast("int")


def threshold_signal(x: str | Column, below: float | Column = 30.0) -> Column:
    """Position 1 when ``x`` is strictly below the threshold, else 0.

    A NULL indicator or a NULL threshold gives 0.
    """
    x = col_of(x)
    b = below if isinstance(below, Column) else F.lit(below)
    return F.when(x < b, F.lit(1)).otherwise(F.lit(0)).cast("int")


def pearson(x: str | Column, y: str | Column) -> Column:
    """Sample Pearson correlation over rows where both inputs are non-NULL.

    NULL with fewer than two such rows or when either side is constant.
    Built from ``covar_samp`` and ``stddev_samp`` so a constant column gives
    NULL instead of a division error.
    """
    x, y = col_of(x), col_of(y)
    both = x.isNotNull() & y.isNotNull()
    xm = F.when(both, x)
    ym = F.when(both, y)
    return F.try_divide(F.covar_samp(xm, ym), F.stddev_samp(xm) * F.stddev_samp(ym))
