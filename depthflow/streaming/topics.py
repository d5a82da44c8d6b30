"""Streaming jobs that keep a topic clean and complete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depthflow.functions.columns import epoch_millis_text
from depthflow.operators.quality import with_verdict
from depthflow.sinks.documents import DocumentStore, TopicSink, write_documents, write_topic


def distinct_messages(source: DataFrame, delay: str = "30 minutes") -> DataFrame:
    """Judge every record and keep one of those that agree in key, value, timestamp and headers.

    Copies share their timestamp, so what is remembered of a record can go
    once the watermark, ``delay`` behind the newest record, has passed it.
    Only the digest of its value is remembered.
    """
    judged = with_verdict(source.withColumn("_text", F.col("value").cast("string")), "_text")
    return (judged.withWatermark("timestamp", delay).withColumn("_digest", F.sha2("value", 256))
            .dropDuplicates(["key", "_digest", "timestamp", "headers"])
            .select("key", "value", "timestamp", "headers", "verdict"))


def run_clean_topic(source: DataFrame, clean: TopicSink, quarantine: DocumentStore, checkpoint: str,
                    delay: str = "30 minutes", trigger: dict | None = None) -> list[StreamingQuery]:
    """Republish each valid book snapshot once, and put all other records aside with their verdict.

    The two queries have checkpoints of their own below ``checkpoint``.  A
    verdict follows from the value, so no record is in both places.
    """
    messages = distinct_messages(source, delay)
    return [write_topic(messages.where("verdict = 'ok'"), clean, f"{checkpoint}/clean", trigger),
            write_documents(messages.where("verdict <> 'ok'"), quarantine, f"{checkpoint}/quarantine", trigger)]


def lost_frames(frames: DataFrame, records: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Text frames for which the topic holds no record, from two streams.

    A frame's record has its symbol as key, its payload as value and its
    capture time in the ``received_at`` header.  A frame counts as lost once
    both streams are ``delay`` past its capture time; until then, both sides
    are kept in state.
    """
    sent = F.get(F.filter("headers", lambda h: h["key"] == "received_at"), F.lit(0))["value"]
    millis = F.when(sent.cast("string").rlike(r"^[0-9]+\z"), sent.cast("string").try_cast("long"))
    arrived = records.select(
        F.timestamp_millis(millis).alias("sent_at"), F.col("key").alias("_key"), sent.alias("_sent"),
        F.sha2("value", 256).alias("_value")).where("sent_at IS NOT NULL").withWatermark("sent_at", delay)
    captured = (frames.where((F.col("opcode") == "text") & F.col("payload").isNotNull())
                .select("frame_id", "feed", "symbol", "channel", "received_at", "payload",
                        F.timestamp_millis(F.unix_millis("received_at")).alias("at"))
                .withWatermark("at", delay))
    same = ((F.col("at") == F.col("sent_at")) & (F.encode("symbol", "UTF-8") == F.col("_key"))
            & (F.encode(epoch_millis_text("received_at"), "UTF-8") == F.col("_sent"))
            & (F.sha2(F.encode("payload", "UTF-8"), 256) == F.col("_value")))
    return (captured.join(arrived, same, "left_outer").where("sent_at IS NULL")
            .select("frame_id", "feed", "symbol", "channel", "received_at", "payload"))


def run_lost_frames(frames: DataFrame, records: DataFrame, store: DocumentStore, checkpoint: str,
                    delay: str = "1 minute", trigger: dict | None = None) -> StreamingQuery:
    """Append every lost frame to ``store`` once, for sending again."""
    return write_documents(lost_frames(frames, records, delay), store, checkpoint, trigger)
