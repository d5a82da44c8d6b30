"""Messages that are almost JSON, and texts that are almost numbers.  All are made up for the test."""

import pytest

from depthflow.functions.columns import to_float32
from depthflow.operators import aggregates, alerts, book, quality

GOOD = '{"lastUpdateId":7,"bids":[["1","2"]],"asks":[["3","4"]]}'


@pytest.mark.parametrize("text, update, verdict", [
    (GOOD, 7, "ok"),
    (f"  {GOOD}\n", 7, "ok"),
    (f"{GOOD} trailing", None, "not_json"),
    (f"{GOOD}{GOOD}", None, "not_json"),
    (f"{GOOD},{GOOD}", None, "not_json"),
    (f"{GOOD}]x", None, "not_json"),
    (GOOD.replace('"', "'"), None, "not_json"),
    (GOOD[:-3], None, "not_json"),
    (f'{GOOD}],"x":[1', None, "not_json"),
    (f'{GOOD},{{"_end":1}}', None, "not_json"),
    (GOOD.replace('"1"', "NaN"), None, "not_json"),
    (GOOD.replace('"1"', "-Infinity"), None, "not_json"),
    (GOOD.replace('"1"', "3."), None, "not_json"),
    (GOOD.replace("7", "NaN"), None, "not_json"),
    (f'{GOOD[:-1]},"more":[{{"x":NaN}}]}}', None, "not_json"),
    (GOOD.replace('"1"', '"NaN"'), 7, "ok"),
    (f'{GOOD[:-1]},"more":[{{"_end":1}}],"_end":5}}', 7, "ok"),
    ("[]", None, "not_json"), ("null", None, "not_json"), ("", None, "not_json"), (None, None, "null_value"),
    (GOOD.replace("7", '"7"'), None, "bad_update_id"),
    (GOOD.replace("bids", "Bids"), 7, "missing_side"),
    ('{"e":"depthUpdate"}', None, "not_snapshot"), ("{}", None, "not_snapshot"),
    ('{"lastUpdateId":7,"bids":[],"asks":"[abc"}', 7, "missing_side"),
    ('{"lastUpdateId":7,"bids":[],"asks":[null,1,{"a":2}]}', 7, "ok"),
])
def test_only_one_complete_object_is_a_message(spark, text, update, verdict):
    raw = spark.createDataFrame([(text, None, "S", "t", 0, 0)],
                                "value string, timestamp timestamp, symbol string, topic string, "
                                "partition int, offset long")
    found = book.snapshots(raw).first()
    assert found["lastUpdateId"] == update
    if verdict == "not_json":
        assert found["bids"] is None and found["asks"] is None
    assert quality.record_verdicts(raw).first()["verdict"] == verdict


def test_only_decimal_numbers_are_numbers(spark):
    texts = ["200000d", "0x1p20", "1.5f", "abc", "1e3", " 7 ", "NaN", None, "0X1p10"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(to_float32("t")).collect()
    found = [r[0] for r in rows]
    assert found[:6] == [None, None, None, None, 1000.0, 7.0] and found[6] != found[6] and found[7:] == [None, None]


@pytest.mark.parametrize("text, counted", [
    ('{"e":"24hrTicker","c":"2.5"}', 1), ('{"e":"24hrTicker","c":"2.5"} more', 0),
    ('{"e":"24hrTicker","c":"2.5"}{"e":"24hrTicker","c":"2.5"}', 0), ('{"e":"24hrTicker","c":2.5}', 0),
    ('{"e":"24hrTicker","c":"2.5\\n"}', 0), ('{"e":"other","c":"2.5"}', 0), ('{"e":"24hrTicker","c":null}', 0),
])
def test_ticker_bars_take_only_complete_ticker_messages(spark, text, counted):
    raw = spark.createDataFrame([(text, 1)], "value string, frame_id long").selectExpr(
        "*", "'S' symbol", "timestamp_seconds(0) timestamp")
    assert aggregates.ticker_bars(raw).count() == counted


def test_header_times_are_digits_only(spark):
    rows = spark.sql("""select 't' topic, 0 partition, id offset, 'S' symbol, timestamp_millis(5) timestamp,
        array(struct('received_at' key, cast(value as binary) value)) headers
        from values (1, '3'), (2, '3\\n'), (3, '+3'), (4, '') as v(id, value)""")
    assert [r["offset"] for r in quality.capture_latency(rows).collect()] == [1]


def test_alert_ids_ignore_session_settings(spark):
    rows = spark.sql("select null symbol, timestamp_millis(5) timestamp, 1L lastUpdateId, 0 level")
    before = rows.select(alerts.alert_id()).first()
    spark.conf.set("spark.sql.jsonGenerator.ignoreNullFields", "false")
    try:
        assert rows.select(alerts.alert_id()).first() == before
    finally:
        spark.conf.unset("spark.sql.jsonGenerator.ignoreNullFields")


def test_books_with_a_price_that_is_no_number_are_not_crossed(spark):
    tops = spark.sql("""select 'S' symbol, timestamp_millis(5) timestamp, cast(bid as float) best_bid,
        cast(ask as float) best_ask from values ('NaN', 1), ('2', 1), ('1', 2), (null, 1) as v(bid, ask)""")
    found = aggregates.crossed_books(tops).first()
    assert (found["quoted"], found["crossed"], found["max_cross"]) == (2, 1, 1.0)
