"""Count into one small array per task and add the arrays up on Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tally(df: DataFrame, count: Callable[[pa.RecordBatch, np.ndarray], None], size: int) -> np.ndarray:
    """Sum over all rows of what ``count`` adds to an array of ``size`` whole numbers for each batch."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, np.int64)
        for batch in batches:
            count(batch, sums)
        places = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums[places])], names=["place", "n"])

    total = np.zeros(size, np.int64)
    for place, n in df.mapInArrow(counted, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        total[place] = n
    return total
