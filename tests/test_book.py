"""Edge cases of the parse path, alerts and window totals on hand-written snapshots."""

import pytest
from pyspark.sql import functions as F

from depthflow.operators import aggregates as agg
from depthflow.operators import alerts, book

from tests.records import at, topic_records

# Made up for the test: snapshots covering each odd shape a feed can send.
EDGE_MESSAGES = [
    (1, '{"lastUpdateId":1,"bids":[["0.5","10"],["0.25","20"]],"asks":[["0.75","30"],["1","40"]]}'),
    (2, '{"lastUpdateId":2,"bids":[["0.5","150000"]],"asks":[["0.75","5"]]}'),
    (3, '{"lastUpdateId":3,"bids":[["0.5","300000"]],"asks":[["0.75","200000"]]}'),
    (4, '{"lastUpdateId":4,"bids":[["0.5","100000"]],"asks":[["0.75","100000.003"]]}'),
    (59.999, '{"lastUpdateId":5,"bids":[["0.5","1"],["0.25","120000"]],"asks":[["0.75","2"]]}'),
    (60, '{"lastUpdateId":6,"bids":[],"asks":[["0.75","110000"]]}'),
    (61, '{"lastUpdateId":7,"bids":[["0.5","999999"]]}'),
    (62, '{"lastUpdateId":8,"bids":[],"asks":[]}'),
    (63, '{"lastUpdateId":9,"bids":[["0.5"]],"asks":[["x","7","extra"]]}'),
    (64, 'not json'),
    (65, '{"e":"tick","E":1}'),
    (66, None),
    (67, '{"bids":[null],"asks":[["1","3"]]}'),
]

EXPECTED_LEVELS = [
    (1, 1, 0, 0.5, 10, 0.75, 30, None),
    (1, 1, 1, 0.25, 20, 1, 40, None),
    (2, 2, 0, 0.5, 150000, 0.75, 5, "buy"),
    (3, 3, 0, 0.5, 300000, 0.75, 200000, "sell"),
    (4, 4, 0, 0.5, 100000, 0.75, 100000, None),
    (59.999, 5, 0, 0.5, 1, 0.75, 2, None),
    (59.999, 5, 1, 0.25, 120000, None, None, "buy"),
    (60, 6, 0, None, None, 0.75, 110000, "sell"),
    (63, 9, 0, 0.5, None, None, 7, None),
    (67, None, 0, None, None, 1, 3, None),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def edge_levels(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield book.levels(topic_records(spark, EDGE_MESSAGES))
    spark.conf.set("spark.sql.ansi.enabled", "true")


def _key(row):
    return tuple(-1 if v is None else v for v in row)


def test_level_rows_and_labels(edge_levels):
    got = (alerts.label_side(edge_levels)
           .select("timestamp", "lastUpdateId", "level", "bids_p", "bids_q", "asks_p",
                   "asks_q", "status").collect())
    want = [(at(t), uid, lvl, bp, bq, ap, aq, st)
            for t, uid, lvl, bp, bq, ap, aq, st in EXPECTED_LEVELS]
    assert sorted(map(tuple, got), key=_key) == sorted(want, key=_key)


def test_alerts_are_the_labelled_levels(edge_levels):
    got = alerts.large_orders(edge_levels).collect()
    assert sorted((r.lastUpdateId, r.status) for r in got) == [
        (2, "buy"), (3, "sell"), (5, "buy"), (6, "sell")]
    assert alerts.large_orders(edge_levels).columns == [
        "timestamp", "lastUpdateId", "status", "bids_p", "asks_p", "bids_q", "asks_q"]


def test_tumbling_totals_keep_all_null_sides(edge_levels):
    got = {r.window_start: (r.sum_bids_q, r.sum_asks_q)
           for r in agg.depth_totals(edge_levels).collect()}
    assert got == {at(0): (670031.0, 300077.0),
                   at(60): (None, 110010.0)}


def test_sliding_totals_per_update_id(edge_levels):
    out = agg.depth_totals(edge_levels, "2 minutes", "1 minute", by=["lastUpdateId"])
    assert out.count() == 16
    assert out.select("lastUpdateId").distinct().count() == 8


def test_rows_per_snapshot_equal_longer_side(spark):
    snaps = book.snapshots(book.decode(topic_records(spark, EDGE_MESSAGES)))
    pairs = book.level_pairs(snaps).groupBy("offset").count()
    sizes = (snaps.where(F.col("bids").isNotNull() & F.col("asks").isNotNull())
             .select("offset", F.greatest(F.size("bids"), F.size("asks")).alias("n"))
             .where("n > 0"))
    joined = sizes.join(pairs, "offset", "full_outer").collect()
    assert all(r["n"] == r["count"] for r in joined)


def test_threshold_is_strict_on_float32_and_nan_is_large(spark):
    # Made up for the test: quantities at the threshold edge.
    msgs = [(1, '{"lastUpdateId":1,"bids":[["1","100000.003"]],"asks":[]}'),
            (2, '{"lastUpdateId":2,"bids":[["1","100000.004"]],"asks":[]}'),
            (3, '{"lastUpdateId":3,"bids":[["1","NaN"]],"asks":[]}'),
            (4, '{"lastUpdateId":4,"bids":[[1, 200000]],"asks":[]}'),
            (5, '{"lastUpdateId":"5","bids":[["1","300000"]],"asks":[]}')]
    got = alerts.symbol_alerts(book.levels(topic_records(spark, msgs))).collect()
    assert sorted((r.offset, r.lastUpdateId) for r in got) == [
        (1, 2), (2, 3), (3, 4), (4, None)]


def test_symbol_is_trimmed_and_upper_cased(spark):
    recs = topic_records(spark, [(1, "{}")], key=" kelpusdq ")
    assert book.decode(recs).first().symbol == "KELPUSDQ"
    assert book.decode(topic_records(spark, [(1, "{}")], key="  ")).first().symbol is None
