"""DataFrame-in, DataFrame-out operators over long ticker-date panels."""
