"""Data-quality checks: record and frame verdicts, bad entries, relay delay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthflow.functions.columns import to_float32, utc_hour
from depthflow.operators.book import drop_copies, with_message
from depthflow.schemas import SNAPSHOT, SNAPSHOT_SIDES


def record_verdicts(raw: DataFrame, copies: bool = False) -> DataFrame:
    """Verdict per decoded record (value text, topic position, symbol, time).

    ``copies`` drops capture copies after judging, shuffling only verdicts.
    """
    judged = with_verdict(raw, "value").select("topic", "partition", "offset", "symbol",
                                               "timestamp", "verdict")
    return drop_copies(judged, copies)


def with_verdict(df: DataFrame, text: str) -> DataFrame:
    """Add ``verdict`` for the message in column ``text``.

    One parse settles complete snapshots, which most messages are.  Only
    where it leaves a field null is the text read again, to tell why.
    """
    parsed = with_message(df, text, SNAPSHOT, "_typed")
    return parsed.withColumn("verdict", _verdict_of(F.col(text), F.col("_typed"))).drop("_typed")


def _verdict_of(text: Column, typed: Column) -> Column:
    has_field = F.arrays_overlap(F.json_object_keys(text), F.array(*[F.lit(k) for k in SNAPSHOT.fieldNames()]))
    # Sides may hold entries of any kind.
    sides = F.from_json(text, SNAPSHOT_SIDES)
    return (F.when(typed["lastUpdateId"].isNotNull() & typed["bids"].isNotNull() & typed["asks"].isNotNull(), F.lit("ok"))
            .when(text.isNull(), F.lit("null_value"))
            .when(typed.isNull(), F.lit("not_json"))
            .when(~F.coalesce(has_field, F.lit(False)), F.lit("not_snapshot"))
            .when(sides["bids"].isNull() | sides["asks"].isNull(), F.lit("missing_side"))
            .when(typed["lastUpdateId"].isNull(), F.lit("bad_update_id"))
            .otherwise(F.lit("ok")))


def frame_verdicts(frames: DataFrame) -> DataFrame:
    return with_frame_verdict(frames).select("frame_id", "feed", "symbol", "channel",
                                             "received_at", "verdict")


def with_frame_verdict(frames: DataFrame) -> DataFrame:
    """Add ``verdict`` to captured frames, reading each payload as ``with_verdict`` does."""
    judged = with_verdict(frames, "payload").withColumnRenamed("verdict", "_snap_verdict")
    payload = F.col("payload")
    verdict = (F.when(F.coalesce(F.col("opcode") != "text", F.lit(True)), F.lit("not_text"))
               .when(payload.isNull() | (payload == ""), F.lit("null_payload"))
               .when(F.col("_snap_verdict") == "not_json", F.lit("not_json"))
               .when(F.col("channel") == "depth", F.col("_snap_verdict"))
               .otherwise(F.lit("ok")))
    return judged.withColumn("verdict", verdict).drop("_snap_verdict")


def verdict_counts(verdicts: DataFrame) -> DataFrame:
    """Records per UTC hour, symbol and verdict."""
    return (verdicts.groupBy(utc_hour("timestamp").alias("hour"), "symbol", "verdict")
            .agg(F.count(F.lit(1)).alias("records")))


def _entry_reason(entry: Column) -> Column:
    p, q = F.get(entry, F.lit(0)), F.get(entry, F.lit(1))
    return (F.when(entry.isNull(), F.lit("null_entry"))
            .when(F.size(entry) < 2, F.lit("short"))
            .when(F.size(entry) > 2, F.lit("long"))
            .when(to_float32(p).isNull() | to_float32(q).isNull(), F.lit("not_numeric")))


def _bad_entries(side: str, arr: str) -> Column:
    tagged = F.transform(F.col(arr), lambda e, i: F.struct(
        F.lit(side).alias("side"), i.alias("level"), _entry_reason(e).alias("reason")))
    return F.filter(tagged, lambda s: s["reason"].isNotNull())


def bad_level_entries(snaps: DataFrame, copies: bool = False) -> DataFrame:
    """One row per side entry that cannot yield a clean price and quantity.

    Entries are judged inside the row with higher-order functions and only
    the bad ones are exploded, so deep clean books cost no extra rows.
    Clean records are dropped before ``copies`` removes capture copies.
    """
    both = snaps.where(F.col("bids").isNotNull() & F.col("asks").isNotNull())
    bad = both.select("topic", "partition", "offset",
                      F.concat(_bad_entries("bid", "bids"), _bad_entries("ask", "asks"))
                      .alias("_bad")).where(F.size("_bad") > 0)
    return drop_copies(bad, copies).select("topic", "partition", "offset", F.inline("_bad"))


def capture_latency(records: DataFrame, copies: bool = False) -> DataFrame:
    """Record time minus the capture time carried in the ``received_at`` header.

    The first header with key ``received_at`` whose value is all ASCII
    digits is used; records without one give no row.
    """
    valid = F.filter("headers", lambda h: (h["key"] == "received_at")
                     & h["value"].cast("string").rlike(r"^[0-9]+\z"))
    millis = F.get(valid, F.lit(0))["value"].cast("string").try_cast("bigint")
    out = drop_copies(records.select("topic", "partition", "offset", "symbol", "timestamp",
                                     millis.alias("_ms")).where(F.col("_ms").isNotNull()),
                      copies)
    return out.select("topic", "partition", "offset", "symbol", "timestamp",
                      F.timestamp_millis("_ms").alias("captured_at"),
                      (F.unix_millis("timestamp") - F.col("_ms")).alias("latency_ms"))
