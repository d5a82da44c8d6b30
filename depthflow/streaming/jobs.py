"""Structured Streaming jobs: alerts, windowed depth and the feed relay.

Each job takes a streaming source DataFrame, applies the same operators
as the batch queries and starts one query with its own checkpoint.  The
alert job is stateless; the depth jobs keep window state (in the state
store configured for the session) and, in append mode, write a window
once, when the watermark passes its end.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depthflow.operators import aggregates as agg
from depthflow.operators import alerts, book, records
from depthflow.sinks.documents import (
    DocumentStore, TopicSink, upsert_stream, write_documents, write_topic,
)


def run_alerts(source: DataFrame, store: DocumentStore, checkpoint: str,
               threshold: float = alerts.LARGE_ORDER_THRESHOLD,
               trigger: dict | None = None, with_symbol: bool = False,
               upsert: bool = False) -> StreamingQuery:
    """Large-order alerts from topic records, appended to the alert store.

    Records that do not parse, other message types and snapshots with a
    missing side yield no level rows and never stop the job.  With
    ``upsert`` each alert carries a deterministic ``_id`` (symbol, time,
    update id, level) and is upserted by it, so replays, retried batches
    and capture copies leave one document per alert.
    """
    levels = book.levels(source)
    if upsert:
        ided = alerts.with_alert_ids(alerts.symbol_alerts(levels, threshold))
        return upsert_stream(ided, store, checkpoint, "_id", trigger)
    out = (alerts.symbol_alerts(levels, threshold) if with_symbol
           else alerts.large_orders(levels, threshold))
    return write_documents(out, store, checkpoint, trigger)


def depth_stream(source: DataFrame, size: str = agg.ONE_MINUTE, slide: str | None = None,
                 by: Sequence[str] = (), watermark: str = "1 minute") -> DataFrame:
    """Window totals of a record stream, with the watermark set on level rows."""
    return agg.depth_totals(book.levels(source), size, slide, by, watermark, nested=True)


def run_depth(source: DataFrame, store: DocumentStore, checkpoint: str,
              size: str = agg.ONE_MINUTE, watermark: str = "1 minute",
              slide: str | None = None, by: Sequence[str] = (),
              trigger: dict | None = None, upsert: bool = False) -> StreamingQuery:
    """Depth totals per window, written to the window store when each window closes.

    Documents keep the nested ``window`` struct of start and end.  With
    ``upsert`` each document carries an ``_id`` made of the window start
    (epoch microseconds) and the group keys, and is upserted by it, so a
    later batch recomputation can replace it in place.
    """
    totals = depth_stream(source, size, slide, by, watermark)
    if upsert:
        return upsert_stream(totals.select(window_doc_id(by).alias("_id"), "*"), store,
                             checkpoint, "_id", trigger)
    return write_documents(totals, store, checkpoint, trigger)


def window_doc_id(by: Sequence[str] = (), start: str = "window.start"):
    """Document id of a window total: the window start as epoch microseconds,
    followed by the group keys as JSON when there are any."""
    ident = F.unix_micros(F.col(start)).cast("string")
    if not by:
        return ident
    return F.concat_ws("|", ident, F.to_json(F.struct(*by)))


def run_aggregate(aggregate: DataFrame, store: DocumentStore, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Append any watermarked streaming aggregate to a store as windows close."""
    return write_documents(aggregate, store, checkpoint, trigger)


def run_relay(frames: DataFrame, sink: TopicSink, checkpoint: str,
              symbols: Iterable[str] | None = None,
              channels: Iterable[str] = ("depth", "ticker"),
              trigger: dict | None = None) -> StreamingQuery:
    """Forward captured text frames unchanged as keyed records to one topic.

    Frames are selected by channel and, if given, symbol before anything
    else; binary frames, pings and null payloads are skipped.
    """
    selected = frames.where(F.col("channel").isin(list(channels)))
    if symbols is not None:
        selected = selected.where(F.col("symbol").isin(list(symbols)))
    return write_topic(records.frames_to_records(selected), sink, checkpoint, trigger)


def run_all(source: DataFrame, alert_store: DocumentStore, window_store: DocumentStore,
            checkpoint_root: str, threshold: float = alerts.LARGE_ORDER_THRESHOLD,
            size: str = agg.ONE_MINUTE, watermark: str = "1 minute",
            trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the alert job and the depth job side by side on one source.

    Each query gets its own checkpoint below ``checkpoint_root``; both are
    started before anything waits, so neither blocks the other.
    """
    return [
        run_alerts(source, alert_store, f"{checkpoint_root}/alerts", threshold, trigger),
        run_depth(source, window_store, f"{checkpoint_root}/depth", size, watermark,
                  trigger=trigger),
    ]


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait until every query has ended, raising the first failure as soon as it happens."""
    running = list(queries)
    while running:
        for q in running:
            if q.exception() is not None:
                raise RuntimeError(f"stream {q.id} failed: {q.exception()}")
        running = [q for q in running if q.isActive]
        if running:
            # Raises the query's own failure; returns after a second otherwise.
            running[0].awaitTermination(1)
