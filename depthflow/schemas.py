"""The shapes that flow between the jobs."""

from pyspark.sql import types as T

# A book snapshot message: update id and two sides of [price, quantity] text pairs.
SNAPSHOT = T.StructType([
    T.StructField("lastUpdateId", T.LongType()),
    T.StructField("bids", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("asks", T.ArrayType(T.ArrayType(T.StringType()))),
])

# A snapshot or an incremental depth event, whose sides are ``b`` and ``a``.
BOOK_MESSAGE = T.StructType([
    *SNAPSHOT.fields,
    T.StructField("e", T.StringType()),
    T.StructField("b", SNAPSHOT["bids"].dataType),
    T.StructField("a", SNAPSHOT["asks"].dataType),
])

# The fields of a snapshot with sides of any entries, used to tell an array from other values.
SNAPSHOT_SIDES = T.StructType([
    T.StructField("bids", T.ArrayType(T.StringType())),
    T.StructField("asks", T.ArrayType(T.StringType())),
])

# A ticker message: its kind and last traded price, kept as sent to tell text from a number.
TICKER = T.StructType([
    T.StructField("e", T.StringType()),
    T.StructField("c", T.VariantType()),
])

HEADERS = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
]))

# A record of a message topic as the topic source delivers it, headers included.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", HEADERS),
])

# A captured WebSocket frame.
FEED_FRAME = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("opcode", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

ALERT_COLUMNS = ["timestamp", "lastUpdateId", "status", "bids_p", "asks_p", "bids_q", "asks_q"]
LEVEL_COLUMNS = ["timestamp", "symbol", "partition", "offset", "lastUpdateId", "level",
                 "bids_p", "bids_q", "asks_p", "asks_q"]
RECORD_KEY = ["topic", "partition", "offset"]
