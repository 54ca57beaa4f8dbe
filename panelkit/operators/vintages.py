"""The indicator as it stood each day, from the prices delivered by then.

Later corrections and backfills change a ticker's whole later indicator, so a table built today shows values
nobody saw at the time. Here each ticker's deliveries are replayed in order of arrival. A delivery changes
the return of its own day and that of the next priced day only; the days of rising and
of falling prices are kept in order, so each day's indicator reads the last ones of either
kind as they were known. A ticker's state is bounded by the calendar, and tickers are independent.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KnownPrices:
    """Prices of one ticker by calendar position, and its signed returns on the positions that count."""

    def __init__(self, counted: set[int]):
        self.counted = counted
        self.price: dict[int, float] = {}
        self.priced: list[int] = []
        self.returns: dict[int, float] = {}
        self.signed: dict[bool, list[int]] = {True: [], False: []}

    def deliver(self, place: int, price: float | None) -> None:
        """Take over a delivered price; None withdraws the price before it."""
        at = bisect_left(self.priced, place)
        if place in self.price:
            del self.price[place], self.priced[at]
        if price is not None:
            self.price[place] = price
            self.priced.insert(at, place)
        for later in {place, *self.priced[at : at + 2]}:
            self._renew(later)

    def _renew(self, place: int) -> None:
        old = self.returns.pop(place, None)
        if old is not None:
            days = self.signed[old > 0]
            del days[bisect_left(days, place)]
        at = bisect_left(self.priced, place)
        base = self.price[self.priced[at - 1]] if at else 0.0
        if place in self.price and place in self.counted and base:
            change = self.price[place] / base - 1.0
            if change:
                self.returns[place] = change
                insort(self.signed[change > 0], place)

    def indicator(self, place: int, window: int) -> float | None:
        """The indicator at a position, None until both kinds of days have occurred ``window`` times."""
        means = []
        for days in self.signed.values():
            end = bisect_right(days, place)
            if end < window:
                return None
            means.append(sum(self.returns[d] for d in days[end - window : end]) / window)
        return 100.0 - 100.0 / (1.0 + means[0] / -means[1])


def known_indicator(versions: DataFrame, calendar: DataFrame, features: DataFrame, window: int = 14) -> DataFrame:
    """``(ticker, date, known_rsi)`` for each row of ``features(ticker, date)``.

    ``versions`` holds ``(ticker, date, known_on, close)``, one row per price and day on which a delivery of
    it arrived, NULL for a missing value. ``calendar`` holds ``(cal_idx, date)``; prices on other dates do not count.
    """
    calendar = calendar.select("cal_idx", "date")
    prices = versions.join(calendar, "date").select("ticker", F.col("cal_idx").alias("priced"), F.unix_date("known_on").alias("known_on"), "close")
    days = features.join(calendar, "date").select("ticker", F.col("cal_idx").alias("place"), F.unix_date("date").alias("day"))

    def replay(prices: pd.DataFrame, days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("place")
        known = KnownPrices(set(days["place"].tolist()))
        prices = prices.sort_values("known_on")
        arrivals = list(zip(prices["known_on"].tolist(), prices["priced"].tolist(), prices["close"].tolist()))
        at, signals = 0, []
        for place, day in zip(days["place"].tolist(), days["day"].tolist()):
            while at < len(arrivals) and arrivals[at][0] <= day:
                _, priced, close = arrivals[at]
                known.deliver(priced, close if close == close else None)
                at += 1
            signals.append(known.indicator(place, window))
        return pd.DataFrame({"ticker": days["ticker"], "day": days["day"], "known_rsi": pd.array(signals, "Float64")})

    found = prices.groupBy("ticker").cogroup(days.groupBy("ticker")).applyInPandas(replay, "ticker string, day int, known_rsi double")
    return found.select("ticker", F.date_from_unix_date("day").alias("date"), "known_rsi")
