"""Streaming semantics: watermark, late rows, restarts, several outputs."""

import math
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from depthflow.sinks.documents import DRAIN, DocumentStore, read_documents, write_documents
from depthflow.sources.topic import read_capture
from depthflow.streaming import jobs
from depthflow.streaming.batches import BatchFolder, await_planned, start_batches, stop_before

from tests.records import at

# Made up for the test: one file per micro-batch of (seconds, bid quantity) rows;
# quantities are powers of two so each total shows which rows counted.
LATE_BATCHES = [
    [(10, 1), (59.999, 2), (60, 4)],
    [(30, 8), (150, 16)],
    [(40, 32)],
    [(50, 64), (70, 128)],
    [(300, 256)],
]


def _write_batches(folder: str) -> None:
    offset = 0
    for i, rows in enumerate(LATE_BATCHES):
        table = pa.table({
            "key": pa.array([b"AAAUSD"] * len(rows), pa.binary()),
            "value": pa.array([f'{{"lastUpdateId":{offset + j},"bids":[["1","{q}"]],"asks":[]}}'
                               .encode() for j, (_, q) in enumerate(rows)], pa.binary()),
            "topic": ["book-depth"] * len(rows),
            "partition": pa.array([0] * len(rows), pa.int32()),
            "offset": pa.array([offset + j for j in range(len(rows))], pa.int64()),
            "timestamp": pa.array([at(t) for t, _ in rows], pa.timestamp("us", tz="UTC")),
            "timestampType": pa.array([0] * len(rows), pa.int32()),
        })
        offset += len(rows)
        path = os.path.join(folder, f"batch-{i}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))


def test_late_rows_follow_the_moving_watermark(spark):
    root = tempfile.mkdtemp(prefix="late-")
    src = os.path.join(root, "src")
    os.makedirs(src)
    _write_batches(src)
    stream = read_capture(spark, src, stream=True, max_files_per_trigger=1)
    store = DocumentStore(path=os.path.join(root, "window"))
    jobs.await_all([jobs.run_depth(stream, store, os.path.join(root, "ck"), trigger=DRAIN)])
    got = {r.window.start: r.sum_bids_q for r in read_documents(spark, store).collect()}
    assert got == {at(0): 43.0, at(60): 132.0, at(120): 16.0}


def test_restart_resumes_after_the_committed_batch(spark, data_root):
    data = f"{data_root}/sf0.001/topic_log.parquet"
    root = tempfile.mkdtemp(prefix="restart-")
    store, ck = BatchFolder(os.path.join(root, "store")), os.path.join(root, "ck")
    first = start_batches(jobs.depth_stream(read_capture(spark, data, stream=True)),
                          stop_before(store, 1), ck)
    assert await_planned(first)
    # Batch 0 took every record but closed no window: nothing is written yet.
    assert store.read(spark).count() == 0
    second = start_batches(jobs.depth_stream(read_capture(spark, data, stream=True)), store, ck)
    assert not await_planned(second)
    streamed = store.read(spark).select("window", "sum_bids_q", "sum_asks_q")
    uninterrupted_root = tempfile.mkdtemp(prefix="plain-")
    plain = DocumentStore(path=os.path.join(uninterrupted_root, "window"))
    jobs.await_all([jobs.run_depth(read_capture(spark, data, stream=True), plain,
                                   os.path.join(uninterrupted_root, "ck"), trigger=DRAIN)])
    expected = read_documents(spark, plain)
    assert streamed.count() == expected.count() > 0
    assert streamed.exceptAll(expected).count() == 0


def test_alert_and_depth_jobs_run_side_by_side(spark, data_root):
    data = f"{data_root}/sf0.001/topic_log.parquet"
    root = tempfile.mkdtemp(prefix="both-")
    alert_store = DocumentStore(path=os.path.join(root, "bigvolume"))
    window_store = DocumentStore(path=os.path.join(root, "window"))
    queries = jobs.run_all(read_capture(spark, data, stream=True), alert_store, window_store,
                           os.path.join(root, "ck"), trigger=DRAIN)
    assert len({q.id for q in queries}) == 2
    jobs.await_all(queries)
    from depthflow.operators import alerts as alert_ops, book as book_ops
    recs = spark.read.parquet(data)
    want_alerts = alert_ops.large_orders(book_ops.levels(recs))
    got_alerts = read_documents(spark, alert_store)
    assert got_alerts.count() == want_alerts.count() > 0
    assert got_alerts.exceptAll(want_alerts).count() == 0
    solo_root = tempfile.mkdtemp(prefix="solo-")
    solo = DocumentStore(path=os.path.join(solo_root, "window"))
    jobs.await_all([jobs.run_depth(read_capture(spark, data, stream=True), solo,
                                   os.path.join(solo_root, "ck"), trigger=DRAIN)])
    got_windows = read_documents(spark, window_store)
    assert got_windows.count() == read_documents(spark, solo).count() > 0
    assert got_windows.exceptAll(read_documents(spark, solo)).count() == 0


def test_throttled_totals_plus_late_drops_equal_batch_totals(spark, data_root):
    from depthflow.plans import batch, streams

    folder = f"{data_root}/sf0.01"
    streamed = {r.window_start: r.sum_bids_q or 0.0
                for r in streams.throttled_depth(spark, folder, per_batch=200).collect()}
    dropped = {}
    for r in streams.late_row_drops(spark, folder, per_batch=200).collect():
        dropped[r.window_start] = dropped.get(r.window_start, 0.0) + \
            (r.bids_q or 0.0) * r.dropped_copies
    full = {r.window_start: r.sum_bids_q or 0.0
            for r in batch.tumbling_depth(spark, folder).collect()}
    assert dropped, "a capped replay of this capture drops some rows as late"
    for start in set(streamed) | set(dropped):
        total = streamed.get(start, 0.0) + dropped.get(start, 0.0)
        if math.isnan(full[start]):
            assert math.isnan(total)
        else:
            assert total == pytest.approx(full[start], rel=1e-9, abs=1e-6)


def test_intake_cap_bounds_every_micro_batch(spark, data_root):
    from depthflow.plans.streams import spool_stream
    from depthflow.sources.topic import spool

    recs = spark.read.parquet(f"{data_root}/sf0.001/topic_log.parquet")
    root = tempfile.mkdtemp(prefix="cap-")
    files = spool(recs, os.path.join(root, "spool"), 40)
    store = DocumentStore(path=os.path.join(root, "bigvolume"))
    query = jobs.run_alerts(spool_stream(spark, files), store, os.path.join(root, "ck"),
                            trigger=DRAIN)
    jobs.await_all([query])
    sizes = [p["numInputRows"] for p in query.recentProgress if p["numInputRows"] > 0]
    n = recs.count()
    assert max(sizes) <= 40 and sum(sizes) == n
    assert len(sizes) >= -(-n // 40)
    from depthflow.operators import alerts as alert_ops, book as book_ops
    want = alert_ops.large_orders(book_ops.levels(recs))
    got = read_documents(spark, store)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_feed_ingest_stream_survives_a_restart(spark, data_root):
    from depthflow.plans import batch
    from depthflow.plans.streams import spool_stream
    from depthflow.sources.feeds import read_feed
    from depthflow.sources.topic import spool

    folder = f"{data_root}/sf0.001"
    frames = spark.read.parquet(f"{folder}/feed_frames.parquet")
    feeds = spark.read.parquet(f"{folder}/feeds.parquet")
    root = tempfile.mkdtemp(prefix="ingest-")
    files = spool(frames, os.path.join(root, "spool"), 10)
    store, ck = BatchFolder(os.path.join(root, "store")), os.path.join(root, "ck")
    for sink in (stop_before(store, 2), store):
        await_planned(start_batches(read_feed(spool_stream(spark, files), "depth", feeds=feeds),
                                    sink, ck))
    got = store.read(spark)
    want = batch.feed_ingest(spark, folder)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_upserting_alert_stream_keeps_one_document_per_alert(spark, data_root):
    from depthflow.operators import alerts as alert_ops, book as book_ops
    from depthflow.sinks.documents import read_upserted

    data = f"{data_root}/sf0.001/topic_log.parquet"
    root = tempfile.mkdtemp(prefix="ups-stream-")
    store = DocumentStore(path=os.path.join(root, "bigvolume"))
    for run in range(2):   # a replay on a fresh checkpoint sends every alert again
        jobs.await_all([jobs.run_alerts(read_capture(spark, data, stream=True), store,
                                        os.path.join(root, f"ck{run}"), trigger=DRAIN, upsert=True)])
    stored = read_upserted(spark, store)
    ids = alert_ops.with_alert_ids(alert_ops.symbol_alerts(book_ops.levels(spark.read.parquet(data))))
    assert stored.count() == ids.select("_id").distinct().count() > 0


def test_stream_reads_a_dataset_folder_named_like_a_file(spark, data_root):
    recs = spark.read.parquet(f"{data_root}/sf0.001/topic_log.parquet")
    root = tempfile.mkdtemp(prefix="dataset-")
    folder = os.path.join(root, "topic_log.parquet")
    recs.repartition(3).write.parquet(folder)
    store = DocumentStore(path=os.path.join(root, "raw"))
    jobs.await_all([write_documents(read_capture(spark, folder, stream=True), store,
                                    os.path.join(root, "ck"), DRAIN)])
    assert read_documents(spark, store).count() == recs.count()


def test_live_jobs_alert_on_every_relayed_frame(spark, data_root):
    from pyspark.sql import functions as F

    from depthflow.operators import alerts as alert_ops, book as book_ops
    from depthflow.plans import streams

    folder = f"{data_root}/sf0.001"
    got = streams.live_jobs(spark, folder)
    frames = spark.read.parquet(f"{folder}/feed_frames.parquet").where(
        "opcode = 'text' AND payload IS NOT NULL")
    records = frames.select(
        F.encode("symbol", "UTF-8").alias("key"), F.encode("payload", "UTF-8").alias("value"),
        F.date_trunc("millisecond", "received_at").alias("timestamp"),
        F.lit(0).alias("partition"), F.col("frame_id").alias("offset"))
    want = alert_ops.large_orders(book_ops.levels(records))
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_a_timed_job_runs_on_until_stopped_and_any_failure_is_raised(spark, data_root):
    source = read_capture(spark, f"{data_root}/sf0.001/topic_log.parquet", stream=True)
    root = tempfile.mkdtemp(prefix="timed-")
    every = {"processingTime": "1 second"}
    healthy = jobs.run_alerts(source, DocumentStore(path=os.path.join(root, "alerts")),
                              os.path.join(root, "ck-alerts"), trigger=every)

    def broken(_batch, _batch_id):
        raise ValueError("made up for the test")

    failing = start_batches(source, broken, os.path.join(root, "ck-broken"), every)
    try:
        with pytest.raises(Exception, match="made up for the test"):
            jobs.await_all([healthy, failing])
        assert healthy.isActive
    finally:
        healthy.stop()


def test_a_long_capture_is_replayed_in_shares_within_the_intake_limit(spark, data_root):
    from depthflow.plans import batch, streams
    from depthflow.sources.topic import spool_shares

    folder = f"{data_root}/sf0.001"
    recs = batch.topic_log(spark, folder)
    shares = spool_shares(recs, os.path.join(tempfile.mkdtemp(prefix="shares-"), "spool"), 20)
    assert len(shares) == recs.count() // 80 > 1
    files = [os.path.join(share, f) for share in shares for f in os.listdir(share) if f.endswith(".parquet")]
    assert max(pq.read_metadata(f).num_rows for f in files) <= 20
    assert sum(pq.read_metadata(f).num_rows for f in files) == recs.count()
    got, want = streams.throttled_alerts(spark, folder, per_batch=20), batch.large_orders(spark, folder)
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


def test_relays_of_several_shares_lose_no_frame_in_a_restart(spark, data_root):
    from depthflow.plans import streams

    folder = f"{data_root}/sf0.001"
    got, want = streams.relay_restart(spark, folder, per_batch=5), streams.feed_relay(spark, folder)
    assert len(got.inputFiles()) > 2
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


def test_alert_jobs_of_several_shares_write_every_alert_once_in_a_restart(spark, data_root):
    from depthflow.plans import batch, streams

    folder = f"{data_root}/sf0.001"
    got, want = streams.alerts_restart(spark, folder, per_batch=20), batch.large_orders(spark, folder)
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


def test_a_long_capture_is_replayed_in_shares_within_the_intake_limit(spark, data_root):
    from depthflow.plans import batch, streams
    from depthflow.sources.topic import spool_shares

    folder = f"{data_root}/sf0.001"
    recs = batch.topic_log(spark, folder)
    shares = spool_shares(recs, os.path.join(tempfile.mkdtemp(prefix="shares-"), "spool"), 20)
    assert len(shares) == recs.count() // 80 > 1
    files = [os.path.join(share, f) for share in shares for f in os.listdir(share) if f.endswith(".parquet")]
    assert max(pq.read_metadata(f).num_rows for f in files) <= 20
    assert sum(pq.read_metadata(f).num_rows for f in files) == recs.count()
    got, want = streams.throttled_alerts(spark, folder, per_batch=20), batch.large_orders(spark, folder)
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


def test_relays_of_several_shares_lose_no_frame_in_a_restart(spark, data_root):
    from depthflow.plans import streams

    folder = f"{data_root}/sf0.001"
    got, want = streams.relay_restart(spark, folder, per_batch=5), streams.feed_relay(spark, folder)
    assert len(got.inputFiles()) > 2
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


def test_alert_jobs_of_several_shares_write_every_alert_once_in_a_restart(spark, data_root):
    from depthflow.plans import batch, streams

    folder = f"{data_root}/sf0.001"
    got, want = streams.alerts_restart(spark, folder, per_batch=20), batch.large_orders(spark, folder)
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
