"""Large resting orders: filter, side label and alert documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthflow.schemas import ALERT_COLUMNS

LARGE_ORDER_THRESHOLD = 100000


def _large(q: str, threshold: float) -> Column:
    # Compared on the 32-bit value; NaN ranks above every number, null never qualifies.
    return F.col(q) > F.lit(threshold)


def large_levels(levels: DataFrame, threshold: float = LARGE_ORDER_THRESHOLD) -> DataFrame:
    """Level rows where either quantity is strictly above the threshold."""
    return levels.where(_large("bids_q", threshold) | _large("asks_q", threshold))


def side_status(threshold: float = LARGE_ORDER_THRESHOLD) -> Column:
    """``sell`` when the ask is large, else ``buy`` when the bid is, else null."""
    return (F.when(_large("asks_q", threshold), F.lit("sell"))
            .when(_large("bids_q", threshold), F.lit("buy")))


def label_side(levels: DataFrame, threshold: float = LARGE_ORDER_THRESHOLD) -> DataFrame:
    """Add ``status``; a level large on both sides is labelled ``sell`` only."""
    return levels.withColumn("status", side_status(threshold))


def symbol_alerts(levels: DataFrame, threshold: float = LARGE_ORDER_THRESHOLD) -> DataFrame:
    """Alerts that keep symbol, level and record position."""
    return (label_side(large_levels(levels, threshold), threshold)
            .select("symbol", "timestamp", "lastUpdateId", "level", "status",
                    "bids_p", "asks_p", "bids_q", "asks_q", "partition", "offset"))


def large_orders(levels: DataFrame, threshold: float = LARGE_ORDER_THRESHOLD) -> DataFrame:
    """One alert per large level with the seven alert columns, prices first."""
    return label_side(large_levels(levels, threshold), threshold).select(*ALERT_COLUMNS)


def alert_id() -> Column:
    """Deterministic document id of an alert: symbol, time, update id and level.

    The four values go into a JSON object with the time as epoch
    microseconds (so the session zone plays no part) and null fields
    omitted, which keeps null distinct from every value; the id is the
    SHA-256 of that text.
    """
    ident = F.to_json(F.struct(
        F.col("symbol").alias("s"), F.unix_micros("timestamp").alias("t"),
        F.col("lastUpdateId").alias("u"), F.col("level").alias("l")), {"ignoreNullFields": "true"})
    return F.sha2(ident, 256)


def with_alert_ids(alerts: DataFrame) -> DataFrame:
    """symbol_alerts rows with ``_id`` added and the record position dropped."""
    return alerts.select(alert_id().alias("_id"), "symbol", "timestamp", "lastUpdateId",
                         "level", "status", "bids_p", "asks_p", "bids_q", "asks_q")
