"""depthflow: order-book depth analytics on Spark.

Captured order-book snapshots (from a message topic or from raw feed
captures) are parsed into typed price levels, large resting orders are
flagged, and depth totals, volume-weighted prices and feed-health
measures are computed over event-time windows.  Every operator is a
DataFrame-to-DataFrame transformation built from Spark built-ins, so the
same code serves batch backfills and Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
