"""The indicator of each ticker in pieces of its history, so that a change costs what it touches.

The indicator moves only on days with a price of the ticker's own: on the days between, the return is 0 and counts
on neither side. A piece holds the prices of a fixed stretch of days with their indicator
values, and what follows needs to go on from it: the last price and the last rising and falling returns. A
delivery for the newest days renews the last piece alone. A late or corrected price renews the pieces from its own
day on until one ends as it did before; a missing price takes the day's return away.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators import panel, returns

PIECE_DAYS = 64
PIECE = "days array<int>, closes array<double>, arrived array<bigint>, batches array<bigint>, rsi array<double>, price double, gains array<double>, losses array<double>"
_FIELDS = [field.split()[0] for field in PIECE.split(", ")]
_END = slice(5, 8)

#: A delivered price: day since 1970, close or None, arrival in microseconds, batch.
Delivery = tuple[int, float | None, int, int]


def _walk(prices: dict[int, tuple], end: tuple, window: int) -> tuple:
    """The piece that holds ``prices``, going on from the ``end`` of the piece before."""
    price, gains, losses = end
    signals = []
    for day in sorted(prices):
        close = prices[day][2]
        if close is not None:
            if price and close:
                change = close / price - 1.0
                if change > 0:
                    gains = [*gains, change][-window:]
                elif change < 0:
                    losses = [*losses, change][-window:]
            price = close
        full = len(gains) == len(losses) == window
        signals.append(100.0 - 100.0 / (1.0 + sum(gains) / -sum(losses)) if full else None)
    arrived, batches, closes = (list(column) for column in zip(*(prices[d] for d in sorted(prices))))
    return sorted(prices), closes, arrived, batches, signals, price, gains, losses


def renewed_pieces(held: Iterable[int], piece_at: Callable[[int], tuple], deliveries: Iterable[Delivery], window: int) -> dict[int, tuple]:
    """The pieces of one ticker that ``deliveries`` change, by number; ``held`` numbers those that exist.

    Of several deliveries for a day the one that arrived last counts, ties going to the larger batch.
    """
    fresh: dict[int, dict[int, tuple]] = {}
    for day, close, arrived, batch in deliveries:
        days = fresh.setdefault(day // PIECE_DAYS, {})
        days[day] = max(days.get(day, (arrived, batch, close)), (arrived, batch, close), key=lambda row: row[:2])
    if not fresh:
        return {}
    held, first = set(held), min(fresh)
    earlier = [number for number in held if number < first]
    end = piece_at(max(earlier))[_END] if earlier else (None, [], [])
    renewed, moved = {}, False
    for number in sorted({n for n in held if n >= first} | fresh.keys()):
        old = piece_at(number) if number in held else None
        if number not in fresh and not moved:
            end = old[_END]
            continue
        prices = {} if old is None else {d: (a, b, c) for d, c, a, b in zip(*old[:4])}
        for day, row in fresh.get(number, {}).items():
            if day not in prices or row[:2] > prices[day][:2]:
                prices[day] = row
        piece = _walk(prices, end, window)
        moved = piece[_END] != (end if old is None else old[_END])
        if piece != old:
            renewed[number] = piece
        end = piece[_END]
    return renewed


def _plain(value):
    """Lists and None in place of arrays and NaN."""
    if hasattr(value, "__len__"):
        return [None if v != v else v for v in (value.tolist() if hasattr(value, "tolist") else value)]
    return None if value is None or value != value else value


def deliveries_of(rows: pd.DataFrame) -> list[Delivery]:
    """Deliveries from the columns ``day, close, arrived, batch``."""
    return [(d, _plain(c), a, b) for d, c, a, b in zip(*(rows[c].tolist() for c in ("day", "close", "arrived", "batch")))]


def as_rows(ticker: str, pieces: dict[int, tuple]) -> pd.DataFrame:
    """Pieces as rows of ``(ticker, piece, ...)``."""
    return pd.DataFrame([(ticker, number, *piece) for number, piece in pieces.items()], columns=["ticker", "piece", *_FIELDS])


def stored_piece(values: Iterable) -> tuple:
    """A piece from stored columns."""
    return tuple(map(_plain, values))


def renew(table: DataFrame | None, deliveries: DataFrame, window: int) -> DataFrame:
    """Pieces that ``deliveries(ticker, day, close, arrived, batch)`` change in the stored ``table`` of pieces.

    Of the pieces before the earliest delivered day only the last one's end is read for each ticker.
    """
    schema = f"ticker string, piece int, {PIECE}"
    first = deliveries.agg(F.floor(F.min("day") / PIECE_DAYS)).first()[0]
    if table is None or first is None:
        table = deliveries.sparkSession.createDataFrame([], schema)
        first = 0
    lists = [F.array().cast(kind).alias(name) for name, kind in (field.split() for field in PIECE.split(", ")[:5])]
    ends = table.where(F.col("piece") < first).groupBy("ticker").agg(F.max_by(F.struct("piece", *_FIELDS[_END]), "piece").alias("end"))
    ends = ends.select("ticker", "end.piece", *lists, *[f"end.{c}" for c in _FIELDS[_END]])
    held = table.where(F.col("piece") >= first).select("ticker", "piece", *_FIELDS).unionByName(ends)
    held = panel.restrict_tickers(held, deliveries)

    def work(arrived: pd.DataFrame, pieces: pd.DataFrame) -> pd.DataFrame:
        known = {row[1]: stored_piece(row[2:]) for row in pieces.itertuples(index=False)}
        changed = renewed_pieces(known, known.__getitem__, deliveries_of(arrived), window)
        return as_rows(arrived["ticker"].iloc[0], changed)

    return deliveries.groupBy("ticker").cogroup(held.groupBy("ticker")).applyInPandas(work, schema)


def indicator_table(pieces: DataFrame, universe: DataFrame, min_obs: int) -> DataFrame:
    """``(ticker, date, ret_1d, fwd_ret_1d, rsi)`` of the universe on its shared calendar, from the stored pieces."""
    points = panel.restrict_tickers(pieces, universe).select("ticker", F.inline(F.arrays_zip("days", "closes", "rsi")))
    points = points.where("closes IS NOT NULL").select("ticker", F.date_from_unix_date("days").alias("date"), F.col("closes").alias("close"), "rsi")
    dense = panel.align_to_calendar(points, panel.calendar_index(points), leading=False, min_obs=min_obs)
    features = returns.return_features(dense, (1,)).select("ticker", "date", "ret_1d", "fwd_ret_1d")
    so_far = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    marked = features.join(points.select("ticker", "date", "rsi"), ["ticker", "date"], "left")
    return marked.select("ticker", "date", "ret_1d", "fwd_ret_1d", F.last("rsi", ignorenulls=True).over(so_far).alias("rsi"))
