"""Wide close-price CSV: one ``Date`` column, then one column per ticker.

This is the exchange format of price loaders. The long panel is the stored
form; wide files are exports, whose ticker list is the only metadata that
reaches the driver.

Writing gathers each date's prices once and joins them into a line in header order, so the number of
tickers is not bound by what a table can hold in columns. Part files each carry the header and
follow each other in time. Doubles are written in Java's shortest round-trip form and empty cells
mean NULL. Reading takes the tickers from the header line, splits every other
line by position, quarantines lines that do not parse, and gives
``(ticker, date, close)`` back.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators.panel import calendar_index

DATE_COLUMN = "Date"

#: Cells of one part file, which one task gathers and writes.
FILE_CELLS = 1_000_000


def write_wide_csv(panel: DataFrame, path: str, tickers: Sequence[str], rows_per_file: int | None = None) -> None:
    """Write ``(ticker, date, close)`` as a wide CSV dataset at ``path``; tickers that are not named are left out.

    By default a file has 5000 dates, or as many as ``FILE_CELLS`` allow when there are many tickers.
    """
    tickers = list(tickers)
    if rows_per_file is None:
        rows_per_file = min(5000, max(FILE_CELLS // max(len(tickers), 1), 1))
    if len(set(tickers)) != len(tickers):
        raise ValueError("ticker names must be distinct")
    spark = panel.sparkSession
    places = spark.createDataFrame(list(enumerate(tickers, 1)), "place int, ticker string")
    cell = F.when(F.col("place").isNotNull() & F.col("close").isNotNull(), F.struct("place", F.col("close").cast("string").alias("text")))
    dates = panel.join(places, "ticker", "left").groupBy("date").agg(F.array_sort(F.collect_list(cell)).alias("cells"))

    def place_of(i):
        return F.coalesce(F.get("cells", i)["place"], F.lit(0))

    filled = F.transform("cells", lambda c, i: F.concat(F.repeat(F.lit(","), c["place"] - place_of(i - 1)), c["text"]))
    rest = F.repeat(F.lit(","), F.lit(len(tickers)) - place_of(F.size("cells") - 1))
    calendar = calendar_index(panel).select("date", F.floor(F.col("cal_idx") / rows_per_file).cast("int").alias("part"))
    lines = dates.join(calendar, "date").select("part", "date", F.concat(F.date_format("date", "yyyy-MM-dd"), F.array_join(filled, ""), rest).alias("line"))
    n_parts = (calendar.agg(F.max("part")).first()[0] or 0) + 1
    header = io.StringIO()
    csv.writer(header, lineterminator="").writerow([DATE_COLUMN, *tickers])
    headers = spark.range(n_parts).select(F.col("id").cast("int").alias("part"), F.lit(None).cast("date").alias("date"), F.lit(header.getvalue()).alias("line"))
    parts = headers.unionByName(lines).repartitionById(n_parts, F.col("part"))
    parts.sortWithinPartitions(F.asc_nulls_first("date")).select("line").write.mode("errorifexists").text(path)


def wide_schema(names: Sequence[str]) -> T.StructType:
    """Schema of a wide file with these header names: a date, then one price per ticker."""
    return T.StructType([T.StructField(names[0], T.DateType()), *[T.StructField(n, T.DoubleType()) for n in names[1:]]])


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the first line of the dataset."""
    first = spark.read.text(path).limit(1).collect()
    if not first:
        raise ValueError(f"no lines in {path}")
    names = next(csv.reader(io.StringIO(first[0].value)))
    if not names or names[0] != DATE_COLUMN:
        raise ValueError(f"first column must be {DATE_COLUMN!r}, found {names[:1]}")
    return names


def read_wide_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a wide CSV back into ``(ticker, date, close)`` plus a quarantine.

    The quarantine holds the raw text of every line with a bad date, a bad number
    or another number of cells than the header; none of its cells are used. Both
    results come from the same parse of each line, whichever columns are read.
    """
    names = read_header(spark, path)
    header = spark.read.text(path).first().value
    lines = spark.read.text(path).where((F.col("value") != header) & (F.trim("value") != ""))
    cells = lines.select("value", F.split("value", ",", -1).alias("cells"))
    number = F.transform(F.slice("cells", 2, len(names)), lambda c: F.nullif(F.trim(c), F.lit("")))
    parsed = cells.select(
        "value", F.size("cells").alias("n"), F.try_to_date(F.get("cells", F.lit(0)), "yyyy-MM-dd").alias("date"),
        F.transform(number, lambda c: F.struct(c.try_cast("double").alias("close"), c.isNotNull().alias("given"))).alias("prices"),
    )
    wrong = F.exists("prices", lambda p: p["given"] & p["close"].isNull())
    bad = (F.col("n") != len(names)) | F.col("date").isNull() | wrong
    tickers = F.split(F.lit("\n".join(names[1:])), "\n")  # one constant, however many there are
    long = parsed.where(~bad).select("date", F.posexplode("prices.close").alias("place", "close"))
    return long.select(F.get(tickers, F.col("place")).alias("ticker"), "date", "close"), parsed.where(bad).select(F.col("value").alias("line"))
