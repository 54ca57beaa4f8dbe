"""Linear forecasts refitted each year on all earlier years.

One aggregate gives each year's sums of products of the inputs and the target. The sums of earlier
years add up to the normal equations of a year's fit, so no row is read once per fit, and a
year's rows never touch its own coefficients.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.columns import pearson

#: Smallest share of its own spread that an input must keep beside the other inputs to have a coefficient.
LEAST_SPREAD = 1e-10


def least_squares(products: np.ndarray) -> np.ndarray | None:
    """Intercept and coefficients from the summed products of ``(1, inputs..., target)``; None if not unique."""
    n = products[0, 0]
    k = len(products) - 2
    if n <= k:
        return None
    means = products[0] / n
    spread = products / n - np.outer(means, means)
    variance = np.diag(spread)[1 : k + 1]
    if np.any(variance <= 1e-14 * np.diag(products)[1 : k + 1] / n):
        return None
    scale = np.sqrt(variance)
    alike = spread[1 : k + 1, 1 : k + 1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(alike)[0] < LEAST_SPREAD:
        return None
    slopes = np.linalg.solve(alike, spread[1 : k + 1, -1] / scale) / scale
    return np.append(means[-1] - slopes @ means[1 : k + 1], slopes)


def yearly_fits(rows: DataFrame, inputs: Sequence[str], target: str, origins: Sequence[float]) -> DataFrame:
    """``(year, n_train, train_mean, intercept, b_<input>...)`` for each year of ``rows(date, ...)`` but the first.

    ``origins`` are typical values of the inputs; sums are taken around them, which keeps their digits.
    Coefficients are NULL where the earlier rows do not determine them. One row of sums per year reaches the driver.
    """
    terms = [F.lit(1.0), *[F.col(c) - o for c, o in zip(inputs, origins)], F.col(target)]
    size = len(terms)
    places = [(i, j) for i in range(size) for j in range(i, size)]
    sums = rows.groupBy(F.year("date").alias("year")).agg(*[F.sum(terms[i] * terms[j]) for i, j in places]).collect()
    total, fits = np.zeros((size, size)), []
    for year, *own in sorted(sums):
        if total[0, 0]:
            fit = least_squares(total)
            if fit is not None:
                fit[0] -= fit[1:] @ np.array(origins)
            n = total[0, 0]
            fits.append((year, int(n), float(total[0, -1] / n), *([None] * (size - 1) if fit is None else fit.tolist())))
        for (i, j), value in zip(places, own):
            total[i, j] += value
            total[j, i] = total[i, j]
    names = ", ".join(f"{c} double" for c in ["train_mean", "intercept", *[f"b_{c}" for c in inputs]])
    return rows.sparkSession.createDataFrame(fits, f"year int, n_train bigint, {names}")


def forecasts(rows: DataFrame, fits: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """``rows`` of the fitted years with ``year``, ``train_mean`` and ``forecast``."""
    value = F.col("intercept")
    for c in inputs:
        value = value + F.col(f"b_{c}") * F.col(c)
    dated = rows.withColumn("year", F.year("date")).join(fits, "year")
    return dated.select("year", *rows.columns, "train_mean", value.alias("forecast"))


def forecast_scores(forecast: DataFrame, target: str) -> DataFrame:
    """``(year, n_test, test_corr, test_r2)``: correlation with the target, and the share of squared deviation from the training mean explained."""
    error = F.sum(F.pow(F.col(target) - F.col("forecast"), 2))
    plain = F.sum(F.when(F.col("forecast").isNotNull(), F.pow(F.col(target) - F.col("train_mean"), 2)))
    return forecast.groupBy("year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_test"), pearson("forecast", target).alias("test_corr"), (1.0 - F.try_divide(error, plain)).alias("test_r2")
    )
