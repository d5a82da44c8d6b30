"""Feed ingest, fan-in and relay records."""

from pyspark.sql import functions as F

from depthflow.plans import batch, streams
from depthflow.sources.feeds import read_feed


def test_default_symbols_leave_out_disabled_feeds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    feeds = spark.read.parquet(f"{folder}/feeds.parquet")
    disabled = [r.symbol for r in feeds.where("channel = 'depth' AND NOT enabled").collect()]
    got = batch.feed_ingest(spark, folder)
    assert got.where(F.col("symbol").isin(disabled)).count() == 0
    assert got.where("channel <> 'depth'").count() == 0


def test_merged_feeds_keep_every_row(spark, data_root):
    folder = f"{data_root}/sf0.01"
    merged = batch.merged_feeds(spark, folder)
    n = batch.feed_ingest(spark, folder).count() + batch.ticker_ingest(spark, folder).count()
    assert merged.count() == n == merged.select("frame_id").distinct().count()


def test_relay_records_carry_capture_time(spark, data_root):
    folder = f"{data_root}/odd"
    recs = batch.topic_records(spark, folder)
    frames = spark.read.parquet(f"{folder}/feed_frames.parquet")
    text = frames.where("opcode = 'text' AND payload IS NOT NULL")
    assert recs.count() == text.count()
    row = recs.join(text, "frame_id").first()
    assert row.value == row.payload.encode()
    assert [h.key for h in row.headers] == ["received_at"]
    assert int(row.headers[0].value.decode()) == int(row.received_at.timestamp() * 1000)


def test_relay_stream_and_restart_write_every_text_frame(spark, data_root):
    folder = f"{data_root}/sf0.001"
    want = batch.topic_records(spark, folder).drop("frame_id")
    for got in (streams.feed_relay(spark, folder), streams.relay_restart(spark, folder)):
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0


def test_catalogue_selects_like_a_list_of_symbols(spark, data_root):
    folder = f"{data_root}/sf0.01"
    frames = spark.read.parquet(f"{folder}/feed_frames.parquet")
    catalogue = spark.read.parquet(f"{folder}/feeds.parquet")
    enabled = [r.symbol for r in catalogue.where("channel = 'depth' AND enabled").collect()]
    listed = read_feed(frames, "depth", enabled)
    joined = read_feed(frames, "depth", feeds=catalogue)
    assert joined.count() == listed.count() > 0
    assert joined.exceptAll(listed).count() == 0
