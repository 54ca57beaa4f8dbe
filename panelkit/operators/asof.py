"""As-of join: each row meets the latest row of another table at or before its own time."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str, right_time: str, values: Sequence[str], tolerance: str | None = None
) -> DataFrame:
    """Every row of ``left`` with the ``values`` of the latest row of ``right`` that has equal ``by`` columns.

    Both tables are put together, sorted once per key, and the right side is carried forward, so no
    row meets more than one other. The values are NULL where no row came before or where the latest is
    older than ``tolerance``, an interval such as ``7 days``; a NULL value in the latest row stays NULL. A row at
    the very same time counts; of several at one time, the one with the highest values. NULL keys and times match
    nothing. ``values`` must be named unlike the columns of ``left``.
    """
    by = list(by)
    found = F.struct(F.col(right_time).alias("at"), *values)
    complete = reduce(lambda a, b: a & b, [right[c].isNotNull() for c in [*by, right_time]])
    later = right.where(complete).select(*by, F.col(right_time).alias("_time"), F.lit(0).alias("_side"), found.alias("_found"))
    asked = left.select(*by, F.col(left_time).alias("_time"), F.lit(1).alias("_side"), F.struct(*left.columns).alias("_row"))
    so_far = Window.partitionBy(*by).orderBy("_time", "_side", "_found").rowsBetween(Window.unboundedPreceding, 0)
    carried = later.unionByName(asked, allowMissingColumns=True).select("_row", F.last("_found", ignorenulls=True).over(so_far).alias("_found"))
    near = F.col(f"_row.{left_time}").isNotNull()
    if tolerance is not None:
        near = near & (F.col("_found.at") >= F.col(f"_row.{left_time}") - F.expr(f"INTERVAL {tolerance}"))
    return carried.where("_row IS NOT NULL").select("_row.*", *[F.when(near, F.col(f"_found.{c}")).alias(c) for c in values])
