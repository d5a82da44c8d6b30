"""Captured WebSocket feeds: per-pair depth and ticker frames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RAW_FEED_COLUMNS = ["frame_id", "symbol", "channel", "value", "timestamp"]


def read_feed(frames: DataFrame, channel: str = "depth",
              symbols: Iterable[str] | None = None,
              feeds: DataFrame | None = None) -> DataFrame:
    """Frames of one channel for a set of pairs, as raw messages tagged with symbol.

    The channel and symbol predicates are applied to the capture before
    anything is parsed, so a capture partitioned by symbol and channel is
    pruned to the selected folders.  Without ``symbols``, the set is the
    enabled feeds of ``channel`` in the ``feeds`` catalogue.  Symbols match
    exactly.  The payload is passed on unchanged, any opcode.
    """
    selected = frames.where(F.col("channel") == channel)
    if symbols is None:
        if feeds is None:
            raise ValueError("give either symbols or the feeds catalogue")
        wanted = feeds.where((F.col("channel") == channel) & F.col("enabled")).select("symbol").distinct()
        selected = selected.join(wanted, "symbol", "left_semi")
    else:
        selected = selected.where(F.col("symbol").isin(list(symbols)))
    return selected.select(
        "frame_id", "symbol", "channel",
        F.col("payload").alias("value"),
        F.col("received_at").alias("timestamp"))


def merge_feeds(*raw: DataFrame) -> DataFrame:
    """Fan several feeds into one table: a union by name, duplicates kept."""
    if not raw:
        raise ValueError("merge_feeds needs at least one feed")
    merged = raw[0]
    for other in raw[1:]:
        merged = merged.unionByName(other)
    return merged
