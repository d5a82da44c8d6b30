"""Verdicts, bad entries, relay delay and order-dependent operators against brute force."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from depthflow.functions.columns import symbol_from_key
from depthflow.operators import book, quality, sequences
from depthflow.plans import batch

from tests.records import at, topic_records

# Made up for the test: one message per verdict, plus odd entries.
VERDICT_MESSAGES = [
    (1, None),
    (2, '{"lastUpdateId":1,"bids":[["1","2"]],"asks":[["3'),
    (3, '{"lastUpdateId":1,"bids":[],"asks":[]} trailing'),
    (4, '[1, 2]'),
    (5, '{"e":"24hrTicker","E":1}'),
    (6, '{"LastUpdateId":1,"Bids":[],"asks":[]}'),
    (7, '{"lastUpdateId":1,"bids":null,"asks":[]}'),
    (8, '{"lastUpdateId":1,"bids":{"a":1},"asks":[]}'),
    (9, '{"lastUpdateId":"7","bids":[],"asks":[]}'),
    (10, '{"lastUpdateId":1.5,"bids":[],"asks":[]}'),
    (11, '{"asks":[], "bids":[]}'),
    (12, ' {\n "lastUpdateId" : 3, "bids":[null,["1"],["x","7","extra"],[1,2]], "asks":[], "x":{} } '),
]
EXPECTED_VERDICTS = ["null_value", "not_json", "not_json", "not_json", "not_snapshot",
                     "missing_side", "missing_side", "missing_side", "bad_update_id",
                     "bad_update_id", "bad_update_id", "ok"]


def test_record_verdicts(spark):
    raw = book.decode(topic_records(spark, VERDICT_MESSAGES), keep=("topic",))
    got = [r.verdict for r in quality.record_verdicts(raw).orderBy("offset").collect()]
    assert got == EXPECTED_VERDICTS


def test_bad_entries_with_reasons(spark):
    snaps = book.snapshots(book.decode(topic_records(spark, VERDICT_MESSAGES[-1:]),
                                       keep=("topic",)), keep=("topic",))
    got = sorted((r.side, r.level, r.reason) for r in quality.bad_level_entries(snaps).collect())
    assert got == [("bid", 0, "null_entry"), ("bid", 1, "short"), ("bid", 2, "long")]


def test_frame_verdicts_check_transport_first(spark):
    # Made up for the test: captured frames of each kind.
    rows = [(1, "a@depth5", "A", "depth", "binary", at(1), None),
            (2, "a@depth5", "A", "depth", "text", at(2), ""),
            (3, "a@depth5", "A", "depth", "text", at(3), "{oops"),
            (4, "a@ticker", "A", "ticker", "text", at(4), '{"e":"24hrTicker"}'),
            (5, "a@depth5", "A", "depth", "text", at(5), '{"e":"depthUpdate"}'),
            (6, "a@depth5", "A", "depth", "text", at(6), '{"lastUpdateId":1,"bids":[],"asks":[]}'),
            (7, "a@depth5", "A", "depth", "ping", at(7), None)]
    frames = spark.createDataFrame(rows, "frame_id long, feed string, symbol string, "
                                   "channel string, opcode string, received_at timestamp, "
                                   "payload string")
    got = [r.verdict for r in quality.frame_verdicts(frames).orderBy("frame_id").collect()]
    assert got == ["not_text", "null_payload", "not_json", "ok", "not_snapshot", "ok", "not_text"]


def test_capture_latency_uses_first_numeric_header(spark):
    recs = topic_records(spark, [(10, "{}"), (11, "{}"), (12, "{}")])
    # Made up for the test: relay headers with a bad value, none, and a wrongly cased key.
    headers = {0: [("relay", b"r1"), ("received_at", b"x1"), ("received_at", b"9000")],
               1: None, 2: [("Received_at", b"1")]}
    schema = "array<struct<key:string,value:binary>>"
    hdr = F.create_map(*[x for k, v in headers.items()
                         for x in (F.lit(k), F.lit(None).cast(schema) if v is None else
                                   F.array(*[F.struct(F.lit(a).alias("key"),
                                                      F.lit(b).alias("value")) for a, b in v]))])
    recs = recs.withColumn("headers", hdr[F.col("offset").cast("int")]).withColumn(
        "symbol", F.lit("AAAUSD"))
    got = quality.capture_latency(recs).collect()
    assert [(r.offset, r.captured_at, r.latency_ms) for r in got] == [
        (0, dt.datetime(1970, 1, 1, 0, 0, 9), 1704067210000 - 9000)]


def test_feed_gaps_across_buckets_match_brute_force(spark, data_root):
    frames = spark.read.parquet(f"{data_root}/odd/feed_frames.parquet")
    times = {}
    for r in frames.select("feed", "received_at").collect():
        times.setdefault(r.feed, []).append(r.received_at)
    want = sorted((feed, a, b) for feed, seen in times.items()
                  for a, b in zip(sorted(seen), sorted(seen)[1:]) if b - a > dt.timedelta(minutes=1))
    got = sorted((r.feed, r.gap_start, r.gap_end) for r in sequences.feed_gaps(frames).collect())
    assert got == want and len(got) > 0


def test_late_records_independent_of_block_size(spark, data_root):
    recs = batch.distinct_topic_records(spark, f"{data_root}/odd").withColumn(
        "symbol", symbol_from_key("key"))
    a = sorted(map(tuple, sequences.late_records(recs, block=7).collect()))
    b = sorted(map(tuple, sequences.late_records(recs).collect()))
    assert a == b and len(a) > 0


@pytest.mark.parametrize("chunk", [1, 2, 3])
def test_episodes_independent_of_chunking(spark, data_root, chunk):
    snaps = batch.distinct_snapshots(spark, f"{data_root}/odd")
    a = sequences.large_order_episodes(snaps, chunk=chunk)
    b = sequences.large_order_episodes(snaps)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0


def test_sequence_numbers_span_buckets_and_null_keys(spark):
    rows = [(k, t) for k in ("a", None) for t in range(10)]
    df = spark.createDataFrame(rows, "k string, t int")
    out = sequences.sequence_numbers(df, ["k"], ["t"], F.floor(F.col("t") / 3), "n")
    got = sorted((r.k or "", r.t, r.n) for r in out.collect())
    assert got == sorted((k or "", t, t + 1) for k, t in rows)


def test_one_high_update_id_gives_one_regression(spark):
    # Made up for the test: ids rise by one but for a single outlier.
    recs = topic_records(spark, [(t, f'{{"lastUpdateId":{i},"bids":[["1","1"]],"asks":[]}}')
                                 for t, i in enumerate([1, 2, 900, 4, 5, 6])])
    snaps = book.snapshots(book.decode(recs, keep=("topic",)), keep=("topic",))
    got = sequences.update_id_regressions(snaps).collect()
    assert [(r.offset, r.previous_id, r.behind) for r in got] == [(3, 900, 896)]


def test_a_busy_hour_of_one_pair_is_cut_into_several_blocks(spark):
    rows = spark.range(20000).select(F.lit("AAAUSD").alias("symbol"), F.col("id").alias("t"))
    blocks = sequences.in_blocks(rows.repartition(4), ["symbol"], ["t"])
    spans = sorted((r.lo, r.hi) for r in blocks.groupBy("_block").agg(
        F.min("t").alias("lo"), F.max("t").alias("hi")).collect())
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_survival_buckets_include_their_upper_bound(spark):
    # Made up for the test: episodes lasting 0, 10, 10.5, 300 and 301 seconds.
    rows = [("A", "bid", 1.0, 0, 0, at(0), at(t), 2, 200000.0) for t in (0, 10, 10.5, 300, 301)]
    episodes = spark.createDataFrame(rows, "symbol string, side string, price float, "
                                     "first_partition int, first_offset long, first_seen timestamp, "
                                     "last_seen timestamp, snapshots long, max_qty float")
    got = sorted((r.bucket, r.max_seconds, r.episodes)
                 for r in sequences.survival_profile(episodes).collect())
    assert got == [(0, 0.0, 1), (1, 10.0, 1), (2, 60.0, 1), (3, 300.0, 1), (4, None, 1)]


def test_prior_value_crosses_buckets_and_empty_gaps(spark):
    # Made up for the test: keys with rows spread over buckets, some buckets empty.
    rows = [(k, t, t * 10) for k in ("a", None) for t in (0, 1, 2, 7, 8, 20)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    out = sequences.prior_value(df, ["k"], ["t"], F.floor(F.col("t") / 3), "v", "prev")
    got = sorted((r.k or "", r.t, r.prev) for r in out.collect())
    ts = (0, 1, 2, 7, 8, 20)
    want = sorted((k or "", t, None if i == 0 else ts[i - 1] * 10)
                  for k in ("a", None) for i, t in enumerate(ts))
    assert got == want
