"""Streaming jobs run over a data folder.

Each function runs a bounded job on the captured tables of ``data_dir``:
the capture is read as a stream (from its earliest record, every file
already present), the job runs to completion with an ``availableNow``
trigger, and the function returns the store's content read back.  Stores,
checkpoints and spools are fresh folders below the session's checkpoint
root (``spark.checkpoint.dir``), so every executor and a restarted driver
can reach them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthflow.functions.columns import flat_window
from depthflow.operators import aggregates as agg
from depthflow.operators import alerts, book, records
from depthflow.plans import batch
from depthflow.session import work_dir
from depthflow.sinks.documents import (
    DRAIN, DocumentStore, TopicSink, read_documents, read_upserted, upsert_documents, upsert_stream,
    write_documents,
)
from depthflow.sources.feeds import read_feed
from depthflow.sources.topic import in_turn, read_table, read_topic_folder, spool_shares
from depthflow.streaming import jobs, notices, topics
from depthflow.streaming.batches import BatchFolder, await_planned, start_batches, stop_before

THROTTLE_RECORDS = 1000
# The depth job also closes windows in each micro-batch, so it takes more at a time.
DEPTH_RECORDS = 2000
STATE_PARTITIONS = 2


def _topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_log", stream=True)


def _flat(store_df: DataFrame) -> DataFrame:
    rest = [c for c in store_df.columns if c != "window"]
    return store_df.select(*flat_window(), *rest)


def _run(query) -> None:
    jobs.await_all([query])


def _window_job(spark: SparkSession, aggregate: DataFrame, name: str) -> DataFrame:
    root = work_dir(spark, name)
    store = DocumentStore(path=f"{root}/store")
    _run(jobs.run_aggregate(aggregate, store, f"{root}/checkpoint", DRAIN))
    return read_documents(spark, store)


# -- streaming jobs ------------------------------------------------------------

def large_order_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert stream over the capture; returns the alert store's documents."""
    root = work_dir(spark, "alerts")
    store = DocumentStore(path=f"{root}/bigvolume")
    _run(jobs.run_alerts(_topic_stream(spark, data_dir), store, f"{root}/checkpoint",
                         trigger=DRAIN))
    return read_documents(spark, store)


def windowed_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute depth stream with a one-minute watermark; returns the closed windows."""
    root = work_dir(spark, "depth")
    store = DocumentStore(path=f"{root}/window")
    _run(jobs.run_depth(_topic_stream(spark, data_dir), store, f"{root}/checkpoint",
                        "1 minute", "1 minute", trigger=DRAIN))
    return _flat(read_documents(spark, store))


def sliding_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding depth per update id as a stream, five-minute watermark; closed windows."""
    stream = jobs.depth_stream(_topic_stream(spark, data_dir), "2 minutes", "1 minute",
                               ["lastUpdateId"], "5 minutes")
    return _flat(_window_job(spark, stream, "sliding-update"))


def sliding_depth_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding two-minute depth as a stream, five-minute watermark; closed windows."""
    stream = jobs.depth_stream(_topic_stream(spark, data_dir), "2 minutes", "1 minute",
                               (), "5 minutes")
    return _flat(_window_job(spark, stream, "sliding-depth"))


def depth_by_symbol_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute depth per pair as a stream; closed windows."""
    stream = jobs.depth_stream(_topic_stream(spark, data_dir), by=["symbol"])
    return _flat(_window_job(spark, stream, "depth-by-symbol"))


def vwap_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted prices per minute and pair as a stream; closed windows."""
    stream = agg.vwap(book.levels(_topic_stream(spark, data_dir)), watermark="1 minute")
    return _window_job(spark, stream, "vwap")


def alert_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert counts per minute, pair and side as a stream; closed windows."""
    levels = book.levels(_topic_stream(spark, data_dir)).withWatermark("timestamp", "1 minute")
    stream = agg.alert_counts(alerts.symbol_alerts(levels))
    return _window_job(spark, stream, "alert-counts")


def combined_sum_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded bid-quantity sums per minute and pair as a stream; closed windows."""
    stream = agg.windowed_combined(book.levels(_topic_stream(spark, data_dir)),
                                   watermark="1 minute")
    return _window_job(spark, stream, "combined")


def feed_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth frames of enabled feeds ingested as a stream; returns the raw messages."""
    feeds = read_table(spark, data_dir, "feeds")
    frames = read_table(spark, data_dir, "feed_frames", stream=True)
    root = work_dir(spark, "feed-ingest")
    store = DocumentStore(path=f"{root}/raw")
    _run(write_documents(read_feed(frames, "depth", feeds=feeds), store, f"{root}/checkpoint",
                         DRAIN))
    return read_documents(spark, store)


def feed_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay stream of captured text frames to a topic; returns the records written."""
    root = work_dir(spark, "relay")
    sink = TopicSink(topic="book-depth", path=f"{root}/topic")
    frames = read_table(spark, data_dir, "feed_frames", stream=True)
    _run(jobs.run_relay(frames, sink, f"{root}/checkpoint", trigger=DRAIN))
    return spark.read.parquet(sink.path).select("key", "value", "headers")


def alerts_and_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both jobs side by side on one source; documents per store."""
    root = work_dir(spark, "alerts-and-depth")
    alert_store = DocumentStore(path=f"{root}/bigvolume")
    window_store = DocumentStore(path=f"{root}/window")
    queries = jobs.run_all(_topic_stream(spark, data_dir), alert_store, window_store,
                           f"{root}/checkpoints", trigger=DRAIN)
    jobs.await_all(queries)
    counts = [read_documents(spark, s).agg(F.count(F.lit(1)).alias("documents"))
              .select(F.lit(name).alias("store"), "documents")
              for name, s in (("bigvolume", alert_store), ("window", window_store))]
    return counts[0].unionByName(counts[1])


# -- restarts and intake limits ------------------------------------------------

def spool_stream(spark: SparkSession, path: str) -> DataFrame:
    schema = spark.read.parquet(path).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
            .parquet(path))


def _restart(spark: SparkSession, parts: list[DataFrame], root: str, at_batch: int = 1) -> DataFrame:
    """Run streams side by side to a planned stop before batch ``at_batch``, restart each on its
    checkpoint until the sources are drained, and read their per-batch stores."""
    stores = [BatchFolder(f"{root}/store/{i}") for i in range(len(parts))]
    for stop in (at_batch, None):
        running = [start_batches(part, stop_before(store, stop), f"{root}/checkpoint/{i}")
                   for i, (part, store) in enumerate(zip(parts, stores))]
        for query in running:
            await_planned(query)
    return reduce(DataFrame.unionByName, [store.read(spark) for store in stores])


def alerts_restart(spark: SparkSession, data_dir: str,
                   per_batch: int = 10 * THROTTLE_RECORDS) -> DataFrame:
    """Alert streams stopped after a committed batch and restarted; the final store."""
    root = work_dir(spark, "alerts-restart")
    shares = spool_shares(batch.topic_log(spark, data_dir), f"{root}/spool", per_batch)
    return _restart(spark, [alerts.large_orders(book.levels(spool_stream(spark, files))) for files in shares], root)


def depth_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records in batch 0; stopped before the batch that writes closed windows."""
    root = work_dir(spark, "depth-restart")
    return _flat(_restart(spark, [jobs.depth_stream(_topic_stream(spark, data_dir))], root))


def relay_restart(spark: SparkSession, data_dir: str,
                  per_batch: int = THROTTLE_RECORDS) -> DataFrame:
    """Relay streams stopped after a committed batch and restarted; the records written."""
    root = work_dir(spark, "relay-restart")
    shares = spool_shares(read_table(spark, data_dir, "feed_frames"), f"{root}/spool", per_batch)
    return _restart(spark, [records.frames_to_records(spool_stream(spark, files)).select("key", "value", "headers")
                            for files in shares], root)


def throttled_alerts(spark: SparkSession, data_dir: str,
                     per_batch: int = THROTTLE_RECORDS) -> DataFrame:
    """Alerts of the capture replayed at most ``per_batch`` records per micro-batch.

    The alert job has no state, so a long capture is taken by several of them
    side by side, each under that limit and with a store folder of its own.
    """
    root = work_dir(spark, "throttled-alerts")
    shares = spool_shares(batch.topic_log(spark, data_dir), f"{root}/spool", per_batch)
    stores = [DocumentStore(path=f"{root}/bigvolume/{i}") for i in range(len(shares))]
    jobs.await_all([jobs.run_alerts(spool_stream(spark, files), store, f"{root}/checkpoint/{i}", trigger=DRAIN)
                    for i, (files, store) in enumerate(zip(shares, stores))])
    return reduce(DataFrame.unionByName, [read_documents(spark, store) for store in stores])


def replay_in_turn(spark: SparkSession, topic: DataFrame, root: str, most: int, start):
    """Run a streaming job over records that arrive in order, at most ``most`` in a micro-batch.

    ``start`` takes the stream and starts the job.  Returns its query once all
    records are taken.
    """
    stream = in_turn(topic, f"{root}/arrived", most)
    # Few records come at once, while every partition of the state costs time in each micro-batch.
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(min(STATE_PARTITIONS, int(usual))))
    try:
        query = start(stream)
    finally:
        spark.conf.set(name, usual)
    _run(query)
    return query


def throttled_depth(spark: SparkSession, data_dir: str, per_batch: int = DEPTH_RECORDS) -> DataFrame:
    """Windowed-depth stream replayed at most ``per_batch`` records per micro-batch."""
    root = work_dir(spark, "throttled-depth")
    store = DocumentStore(path=f"{root}/window")
    replay_in_turn(
        spark, batch.topic_log(spark, data_dir), root, per_batch,
        lambda stream: jobs.run_depth(stream, store, f"{root}/checkpoint", trigger=DRAIN))
    return _flat(read_documents(spark, store))


def late_row_drops(spark: SparkSession, data_dir: str, per_batch: int = DEPTH_RECORDS) -> DataFrame:
    """Records whose level rows the throttled windowed-depth stream dropped as late.

    The capture is replayed as in ``throttled_depth``: partitions that run
    ahead in event time move the watermark past rows of others.  The stream
    counts, per window and record, the copies it took (by their level-0
    row).  Over the windows the stream closed, a record copy in the batch
    recomputation that the stream did not count was dropped.  One row per
    dropped record: its window, how many copies were dropped, and per copy
    its level rows and quantities; ``window_dropped`` counts the dropped
    level rows of the whole window.
    """
    root = work_dir(spark, "late-rows")
    store = DocumentStore(path=f"{root}/window")
    record = ["topic", "partition", "offset"]

    def count_records(stream: DataFrame):
        levels = book.levels(stream, keep=["topic"]).withWatermark("timestamp", "1 minute")
        counted = levels.groupBy(agg.time_window(), *record).agg(
            F.count(F.when(F.col("level") == 0, 1)).alias("streamed"))
        return jobs.run_aggregate(counted, store, f"{root}/checkpoint", DRAIN)

    topic = batch.topic_log(spark, data_dir)
    query = replay_in_turn(spark, topic, root, per_batch, count_records)
    final_watermark = F.to_timestamp(F.lit(query.lastProgress["eventTime"].get("watermark")))
    per_copy = (book.levels(topic, keep=["topic"]).withColumn("window", agg.time_window())
                .groupBy("window", *record, "symbol", "timestamp")
                .agg(F.count(F.when(F.col("level") == 0, 1)).alias("copies"),
                     F.count(F.lit(1)).alias("_rows"),
                     F.sum(F.col("bids_q").cast("double")).alias("_bids"),
                     F.sum(F.col("asks_q").cast("double")).alias("_asks")))
    closed = per_copy.where(F.col("window.end") <= final_watermark)
    dropped = (closed.join(read_documents(spark, store), ["window", *record], "left")
               .withColumn("dropped_copies", F.col("copies") - F.coalesce("streamed", F.lit(0)))
               .where(F.col("dropped_copies") > 0)
               .select(*flat_window(), "partition", "offset", "symbol", "timestamp",
                       "dropped_copies",
                       (F.col("_rows") / F.col("copies")).cast("long").alias("level_rows"),
                       (F.col("_bids") / F.col("copies")).alias("bids_q"),
                       (F.col("_asks") / F.col("copies")).alias("asks_q")))
    per_window = dropped.groupBy("window_start").agg(
        F.sum(F.col("level_rows") * F.col("dropped_copies")).alias("window_dropped"))
    return dropped.join(per_window, "window_start")


def live_jobs(spark: SparkSession, data_dir: str, every: str = "1 second",
              portions: int = 3) -> DataFrame:
    """Relay, alert job and depth job live at once; frames reach both stores through the topic.

    The captured frames arrive in ``portions`` while the jobs run.  Once all
    have passed through, the jobs are stopped and the alert store is returned.
    """
    root = work_dir(spark, "live")
    frames = read_table(spark, data_dir, "feed_frames")
    arrived = f"{root}/frames"
    first, *later = frames.randomSplit([1.0] * portions, seed=1)
    first.write.parquet(arrived)
    sink = TopicSink(topic="book-depth", path=f"{root}/topic")
    alert_store = DocumentStore(path=f"{root}/bigvolume")
    trigger = {"processingTime": every}
    relay = jobs.run_relay(spark.readStream.schema(frames.schema).parquet(arrived), sink,
                           f"{root}/checkpoints/relay", trigger=trigger)
    running = [relay, *jobs.run_all(read_topic_folder(spark, sink.path), alert_store,
                                    DocumentStore(path=f"{root}/window"), f"{root}/checkpoints",
                                    trigger=trigger)]
    try:
        for portion in later:
            portion.write.mode("append").parquet(arrived)
        for query in running:
            query.processAllAvailable()
    finally:
        for query in running:
            query.stop()
    return read_documents(spark, alert_store)


def resting_order_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One notice when each large resting order appears, and one when it has gone."""
    root = work_dir(spark, "notices")
    store = DocumentStore(path=f"{root}/notices")
    _run(notices.run_notices(_topic_stream(spark, data_dir), store, f"{root}/checkpoint", trigger=DRAIN))
    return read_documents(spark, store)


def clean_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid snapshot of the topic once; the rest goes to a quarantine."""
    root = work_dir(spark, "clean")
    clean = TopicSink(topic="book-depth-clean", path=f"{root}/topic")
    jobs.await_all(topics.run_clean_topic(_topic_stream(spark, data_dir), clean,
                                          DocumentStore(path=f"{root}/quarantine"), f"{root}/checkpoints",
                                          trigger=DRAIN))
    return spark.read.parquet(clean.path).select("key", "value", "timestamp", "headers")


def window_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream closed windows into the store by id, then upsert the batch recomputation."""
    root = work_dir(spark, "window-upsert")
    store = DocumentStore(path=f"{root}/window")
    closed = jobs.depth_stream(_topic_stream(spark, data_dir))
    closed = closed.select(*flat_window(), "sum_bids_q", "sum_asks_q")
    closed = closed.select(jobs.window_doc_id(start="window_start").alias("_id"), "*")
    _run(upsert_stream(closed, store, f"{root}/checkpoint", trigger=DRAIN))
    recomputed = batch.tumbling_depth(spark, data_dir)
    upsert_documents(recomputed.select(jobs.window_doc_id(start="window_start").alias("_id"), "*"),
                     store)
    return read_upserted(spark, store)
