"""Panel time-series research on Spark: prices, returns, indicator, backtests."""

__version__ = "0.1.0"
