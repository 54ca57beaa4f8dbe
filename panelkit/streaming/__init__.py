"""Incremental and streaming maintenance of current closes and indicators."""
