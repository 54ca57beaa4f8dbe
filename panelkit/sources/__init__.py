"""Source tables and sinks: vendor bars, member pages, CSV panels, snapshots."""
