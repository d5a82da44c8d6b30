"""Streaming jobs on the topic itself: notices of resting orders, the clean topic and lost frames."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from depthflow.operators import book, quality, sequences
from depthflow.plans import batch, streams
from depthflow.sinks.documents import DRAIN, DocumentStore, TopicSink, read_documents
from depthflow.sources.topic import with_portion
from depthflow.streaming import jobs, notices, topics

from tests.records import at, topic_records


def _norm(rows):
    plain = lambda v: "NaN" if isinstance(v, float) and math.isnan(v) else v
    return sorted((tuple(plain(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_notices_equal_the_episodes_up_to_the_watermark(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    if not os.path.isdir(folder):
        pytest.skip("this copy of the tables is missing")
    snaps = batch.keyed_snapshots(spark, folder)
    newest = snaps.where(sequences._yields_levels()).agg(F.max("timestamp")).first()[0]
    cut = snaps.where(F.col("timestamp") <= F.lit(newest - dt.timedelta(minutes=1)))
    s = sequences.numbered_snapshots(cut, copies=True)
    episodes = sequences.episodes_of(s)
    first = s.select("symbol", F.col("_idx").alias("first_idx"), F.inline("_large")).groupBy(
        "symbol", "first_idx", "side", "price").agg(F.max("qty").alias("first_qty"))
    key = ["symbol", "side", "price", "first_partition", "first_offset"]
    appeared = (episodes.join(first, ["symbol", "first_idx", "side", "price"])
                .select(*key, F.lit("appeared"), "first_seen", F.lit(1).cast("long"), "first_qty"))
    ended = (episodes.join(s.select("symbol", (F.col("_idx") - 1).alias("last_idx"), "timestamp"), ["symbol", "last_idx"])
             .select(*key, F.lit("ended"), "timestamp", "snapshots", "max_qty"))
    found = _norm(streams.resting_order_notices(spark, folder).collect())
    assert found == _norm(appeared.union(ended).collect()) and len(found) > 10


def book_of(*quantities, price="1"):
    return '{"lastUpdateId":1,"bids":[%s],"asks":[]}' % ",".join(f'["{price}","{q}"]' for q in quantities)


def test_resting_orders_survive_a_restart_and_copies(spark):
    root = tempfile.mkdtemp(prefix="notices-")
    big, small = 200_000, 1
    parts = [[(0, book_of(big)), (10, book_of(big, 300_000)), (200, book_of(small))],
             [(5, book_of(small)), (190, book_of("NaN")), (400, book_of(small))]]
    store, schema = DocumentStore(path=f"{root}/store"), None
    for i, part in enumerate(parts):
        rows = topic_records(spark, part).withColumn("offset", F.col("offset") + 10 * i)
        rows.union(rows).write.mode("append").parquet(f"{root}/topic")
        schema = rows.schema
        jobs.await_all([notices.run_notices(spark.readStream.schema(schema).parquet(f"{root}/topic"), store,
                                            f"{root}/checkpoint", trigger=DRAIN)])
    found = _norm(r[5:] for r in read_documents(spark, store).collect())
    # The snapshot at 5 seconds came after its minute was over, and is left out.
    assert found == _norm([("appeared", at(0), 1, 200_000.0), ("ended", at(200), 3, math.nan)])


def large_of(spark, books, first=0):
    rows = topic_records(spark, books).withColumn("offset", F.col("offset") + first)
    return sequences.large_entries(book.snapshots(book.decode(rows, ["topic"]), ["topic"]))


def test_backlog_of_one_pair_is_spread_over_tasks(spark):
    root = tempfile.mkdtemp(prefix="notices-")
    topic_records(spark, [(i, book_of(200_000 if i % 10 else 1)) for i in range(400)]).write.parquet(f"{root}/topic")
    topic = spark.readStream.schema(spark.read.parquet(f"{root}/topic").schema).parquet(f"{root}/topic")
    store = DocumentStore(path=f"{root}/store")
    # So few rows would otherwise be brought together again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        jobs.await_all([notices.run_notices(topic, store, f"{root}/checkpoint", trigger=DRAIN)])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = [r["count"] for r in spark.read.parquet(f"{root}/checkpoint/orders/*/taken").groupBy("_block").count().collect()]
    assert sum(sizes) == 340 and max(sizes) < 100
    found = _norm(r[5:] for r in read_documents(spark, store).collect())
    assert found == _norm([("appeared", at(i + 1), 1, 200_000.0) for i in range(0, 339, 10)]
                          + [("ended", at(i), 9, 200_000.0) for i in range(10, 340, 10)])


def test_repeated_batches_append_no_notice_twice(spark):
    root = tempfile.mkdtemp(prefix="notices-")
    store = DocumentStore(path=f"{root}/store")
    big, small = book_of(200_000), book_of(1)
    batches = [[(0, big), (70, small)], [(140, big), (141, small), (300, small)], [(310, small)], [(500, small)]]
    for i, books in enumerate(batches):
        # A new run may find that the last batch was written but not committed.
        for _ in range(2):
            notices.RestingOrders(spark, store, f"{root}/orders", "1 minute")(large_of(spark, books, 10 * i), i)
    found = _norm(r[5:] for r in read_documents(spark, store).collect())
    assert found == _norm([("appeared", at(0), 1, 200_000.0), ("ended", at(70), 1, 200_000.0),
                           ("appeared", at(140), 1, 200_000.0), ("ended", at(141), 1, 200_000.0)])
    with pytest.raises(ValueError, match="new checkpoint"):
        notices.RestingOrders(spark, store, f"{root}/other", "1 minute")(large_of(spark, [(0, big)]), 4)


def test_only_the_last_two_batches_are_kept(spark):
    root = tempfile.mkdtemp(prefix="notices-")
    orders = notices.RestingOrders(spark, DocumentStore(path=f"{root}/store"), f"{root}/orders", "1 minute")
    for i in range(4):
        orders(large_of(spark, [(100 * i, book_of(200_000))], i), i)
    assert sorted(name.split("-")[0] for name in os.listdir(f"{root}/orders")) == ["2", "3"]
    assert [r["notice"] for r in read_documents(spark, orders.store).collect()] == ["appeared"]


def test_clean_topic_and_quarantine_hold_every_record_once(spark, data_root):
    source = spark.read.parquet(f"{data_root}/sf0.01/topic_log.parquet")
    root = tempfile.mkdtemp(prefix="clean-")
    for i, part in enumerate(source.randomSplit([1.0, 1.0], seed=2)):
        # The second run starts anew on the checkpoints of the first and sees all retries of its records.
        part.write.mode("append").parquet(f"{root}/topic")
        jobs.await_all(topics.run_clean_topic(
            spark.readStream.schema(source.schema).parquet(f"{root}/topic"), TopicSink("clean", path=f"{root}/clean"),
            DocumentStore(path=f"{root}/quarantine"), f"{root}/checkpoints", delay="5 hours", trigger=DRAIN))
    columns = ["key", "value", "timestamp", "headers"]
    clean = spark.read.parquet(f"{root}/clean").select(*columns)
    rest = spark.read.parquet(f"{root}/quarantine")
    judged = quality.with_verdict(source.withColumn("text", F.col("value").cast("string")), "text")
    for got, wanted in ((clean, judged.where("verdict = 'ok'").select(*columns).distinct()),
                        (rest.select(*columns, "verdict"), judged.where("verdict <> 'ok'").select(*columns, "verdict").distinct())):
        assert got.count() == wanted.count() > 0
        assert got.exceptAll(wanted).count() == 0
    whole = streams.clean_topic(spark, f"{data_root}/sf0.01")
    assert whole.count() == clean.count() and whole.exceptAll(clean).count() == 0


def test_frames_are_lost_only_if_no_record_has_all_their_parts(spark):
    root = tempfile.mkdtemp(prefix="lost-")
    # Made up for the test: (id, symbol, opcode, second, payload); the topic lacks or alters some of them.
    frames = [(1, "A", "text", 0, "a"), (2, "A", "text", 1, "b"), (3, "B", "text", 2, "a"), (4, "A", "ping", 3, None),
              (5, "A", "text", 4, "a"), (6, "A", "text", 1, "b"), (7, "A", "text", 900, "z")]
    sent = [("A", "a", 0), ("A", "b", 1), ("A", "a", 2), ("A", "a ", 4), ("A", "z", 900)]
    spark.createDataFrame([(i, s, o, at(t), p) for i, s, o, t, p in frames],
                          "frame_id long, symbol string, opcode string, received_at timestamp, payload string").selectExpr(
        "*", "'f' feed", "'depth' channel").write.parquet(f"{root}/frames")
    spark.createDataFrame([(k, v, at(t)) for k, v, t in sent], "k string, v string, t timestamp").selectExpr(
        "cast(k as binary) key", "cast(v as binary) value",
        "array(struct('received_at' key, cast(cast(unix_millis(t) as string) as binary) value)) headers"
    ).write.parquet(f"{root}/topic")
    stream = lambda name: spark.readStream.schema(spark.read.parquet(f"{root}/{name}").schema).parquet(f"{root}/{name}")
    store = DocumentStore(path=f"{root}/lost")
    for _ in range(2):
        jobs.await_all([topics.run_lost_frames(stream("frames"), stream("topic"), store, f"{root}/checkpoint",
                                               trigger=DRAIN)])
    assert sorted(r["frame_id"] for r in read_documents(spark, store).collect()) == [3, 5]


def test_no_portion_exceeds_the_record_limit(spark, data_root):
    source = spark.read.parquet(f"{data_root}/sf0.01/topic_log.parquet")
    cut = with_portion(source, 300)
    sizes = [r["count"] for r in cut.groupBy("portion").count().collect()]
    assert max(sizes) <= 300 and sum(sizes) == source.count() and len(sizes) >= -(-source.count() // 300)
    order = cut.groupBy("topic", "partition", "portion").agg(F.min("offset").alias("a"), F.max("offset").alias("b")).collect()
    for x in order:
        assert all(x["b"] <= y["a"] for y in order if y["partition"] == x["partition"] and y["portion"] > x["portion"])
    with pytest.raises(ValueError, match="too small"):
        with_portion(source, 1)


def test_one_job_takes_capped_arrivals_in_turn(spark, data_root):
    topic = batch.topic_log(spark, f"{data_root}/sf0.001")
    root = tempfile.mkdtemp(prefix="turns-")
    store = DocumentStore(path=f"{root}/store")
    query = streams.replay_in_turn(spark, topic, root, 100,
                                   lambda stream: jobs.run_depth(stream, store, f"{root}/checkpoint", trigger=DRAIN))
    taken = [p["numInputRows"] for p in query.recentProgress]
    # Between any two portions, one empty record closes windows.
    assert set(taken[1::2]) == {1} and max(taken[::2]) <= 100 and sum(taken[::2]) == topic.count()
    marks = [p["eventTime"]["watermark"] for p in query.recentProgress]
    assert marks == sorted(marks) and len(set(marks)) > 2
