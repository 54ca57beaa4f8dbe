"""Caller-supplied Python functions applied per group.

``grouped_transform`` is the escape hatch for series logic that built-in
functions cannot express: Spark shuffles rows by the group key and hands each
group to the caller's pandas function as Arrow batches. Groups are keyed by
ticker (bounded by the calendar length) or by date (bounded by the number of
tickers), so no group grows with the whole table. Built-in operators cover
every fixed computation of the library; this path is for user functions only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from panelkit.functions.columns import missing_to_null


def grouped_transform(
    df: DataFrame,
    key: str,
    order: str,
    columns: Sequence[str],
    fn: Callable[[pd.Series], pd.Series],
    suffix: str = "_out",
) -> DataFrame:
    """Apply ``fn`` to each column of each group, in ``order``, and align back.

    ``fn`` maps a Series to a Series indexed like (a subset of) its input;
    rows it omits come back NULL. Adds ``<column><suffix>`` as doubles.
    """
    columns = list(columns)
    out_names = [f"{c}{suffix}" for c in columns]
    schema = T.StructType(
        list(df.schema.fields) + [T.StructField(n, T.DoubleType()) for n in out_names]
    )

    def apply(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable").reset_index(drop=True)
        for c, name in zip(columns, out_names):
            result = pd.Series(fn(pdf[c]), dtype="float64")
            pdf[name] = result.reindex(pdf.index)
        return pdf

    out = df.groupBy(key).applyInPandas(apply, schema)
    return out.select(*df.columns, *[missing_to_null(n).alias(n) for n in out_names])
