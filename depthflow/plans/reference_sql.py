"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each constant computes, over views named ``topic_log``, ``feed_frames``
and ``feeds``, what the query of the same name returns.  The SQL parses
the JSON with DuckDB's own JSON functions and computes windows with epoch
arithmetic, sharing no logic with the Spark code; the tests compare the
two.
"""

# Level rows: decode, parse, pair and type, written independently of the Spark path.
LEVEL_ROWS = r"""
decoded AS (
  SELECT decode(value) AS v, "timestamp" AS ts, "partition" AS part, "offset" AS off, topic,
         NULLIF(upper(regexp_replace(decode(key), '^\s+|\s+$', '', 'g')), '') AS symbol
  FROM topic_log
),
valid AS (
  SELECT d.*, CASE WHEN json_valid(v) THEN v END AS vj FROM decoded d
),
parsed AS (
  SELECT a.*, coalesce(json_type(vj) = 'OBJECT', false) AS is_obj,
         CASE WHEN json_type(vj) = 'OBJECT' THEN vj END AS j
  FROM valid a
),
sides AS (
  SELECT p.*,
    CASE WHEN json_type(j, '$.lastUpdateId') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.lastUpdateId') AS BIGINT) END AS uid,
    CASE WHEN json_type(j, '$.bids') = 'ARRAY'
         THEN CAST(json_extract(j, '$.bids') AS JSON[]) END AS bids_json,
    CASE WHEN json_type(j, '$.asks') = 'ARRAY'
         THEN CAST(json_extract(j, '$.asks') AS JSON[]) END AS asks_json
  FROM parsed p
),
typed AS (
  SELECT s.*,
    CASE WHEN bids_json IS NOT NULL AND len(list_filter(bids_json,
              lambda e: e IS NOT NULL AND json_type(e) NOT IN ('NULL', 'ARRAY'))) = 0
         THEN list_transform(bids_json, lambda e: CASE WHEN e IS NULL OR json_type(e) = 'NULL' THEN NULL
              ELSE list_transform(CAST(e AS JSON[]), lambda x: CASE
                   WHEN x IS NULL OR json_type(x) = 'NULL' THEN NULL
                   WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$')
                   ELSE CAST(x AS VARCHAR) END) END) END AS bids,
    CASE WHEN asks_json IS NOT NULL AND len(list_filter(asks_json,
              lambda e: e IS NOT NULL AND json_type(e) NOT IN ('NULL', 'ARRAY'))) = 0
         THEN list_transform(asks_json, lambda e: CASE WHEN e IS NULL OR json_type(e) = 'NULL' THEN NULL
              ELSE list_transform(CAST(e AS JSON[]), lambda x: CASE
                   WHEN x IS NULL OR json_type(x) = 'NULL' THEN NULL
                   WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$')
                   ELSE CAST(x AS VARCHAR) END) END) END AS asks
  FROM sides s
),
levels AS (
  SELECT t.ts AS "timestamp", t.symbol, t.part AS "partition", t.off AS "offset", t.topic,
         t.uid AS "lastUpdateId", CAST(r.i AS INTEGER) AS level,
         TRY_CAST(t.bids[r.i + 1][1] AS FLOAT) AS bids_p,
         TRY_CAST(t.bids[r.i + 1][2] AS FLOAT) AS bids_q,
         TRY_CAST(t.asks[r.i + 1][1] AS FLOAT) AS asks_p,
         TRY_CAST(t.asks[r.i + 1][2] AS FLOAT) AS asks_q
  FROM typed t, range(greatest(len(t.bids), len(t.asks))) r(i)
  WHERE t.bids IS NOT NULL AND t.asks IS NOT NULL
),
minute AS (
  SELECT l.*, floor(epoch_us(l."timestamp") / 60000000)::BIGINT AS m FROM levels l
)
"""


def _with(body: str) -> str:
    return "WITH " + LEVEL_ROWS.strip() + "\n" + body


def _window(m: str, minutes: int) -> str:
    return (f"to_timestamp(({m}) * 60) AS window_start, "
            f"to_timestamp(({m}) * 60 + {minutes * 60}) AS window_end")


DECODE_RECORDS = r"""
SELECT decode(value) AS value, "timestamp",
       NULLIF(upper(regexp_replace(decode(key), '^\s+|\s+$', '', 'g')), '') AS symbol,
       "partition", "offset"
FROM topic_log
"""

BOOK_LEVELS = _with("""
SELECT "timestamp", symbol, "partition", "offset", "lastUpdateId", level,
       bids_p, bids_q, asks_p, asks_q FROM levels
""")

LARGE_LEVELS = _with("""
SELECT "timestamp", symbol, "partition", "offset", "lastUpdateId", level,
       bids_p, bids_q, asks_p, asks_q FROM levels
WHERE bids_q > 100000 OR asks_q > 100000
""")

SIDE_LABELS = _with("""
SELECT "timestamp", symbol, "partition", "offset", "lastUpdateId", level,
       bids_p, bids_q, asks_p, asks_q,
       CASE WHEN asks_q > 100000 THEN 'sell' WHEN bids_q > 100000 THEN 'buy' END AS status
FROM levels
""")

LARGE_ORDERS = _with("""
SELECT "timestamp", "lastUpdateId",
       CASE WHEN asks_q > 100000 THEN 'sell' ELSE 'buy' END AS status,
       bids_p, asks_p, bids_q, asks_q
FROM levels WHERE bids_q > 100000 OR asks_q > 100000
""")

SYMBOL_ALERTS = _with("""
SELECT symbol, "timestamp", "lastUpdateId", level,
       CASE WHEN asks_q > 100000 THEN 'sell' ELSE 'buy' END AS status,
       bids_p, asks_p, bids_q, asks_q, "partition", "offset"
FROM levels WHERE bids_q > 100000 OR asks_q > 100000
""")

TUMBLING_DEPTH = _with(f"""
SELECT {_window('m', 1)},
       SUM(CAST(bids_q AS DOUBLE)) AS sum_bids_q, SUM(CAST(asks_q AS DOUBLE)) AS sum_asks_q
FROM minute GROUP BY m
""")

DEPTH_BY_SYMBOL = _with(f"""
SELECT {_window('m', 1)}, symbol,
       SUM(CAST(bids_q AS DOUBLE)) AS sum_bids_q, SUM(CAST(asks_q AS DOUBLE)) AS sum_asks_q
FROM minute GROUP BY m, symbol
""")

DEPTH_BY_LEVEL = _with(f"""
SELECT {_window('m', 1)}, symbol, level, COUNT(*) AS n_rows,
       SUM(CAST(bids_q AS DOUBLE)) AS sum_bids_q, SUM(CAST(asks_q AS DOUBLE)) AS sum_asks_q
FROM minute GROUP BY m, symbol, level
""")

SLIDING_DEPTH = _with(f"""
SELECT {_window('m - k', 2)},
       SUM(CAST(bids_q AS DOUBLE)) AS sum_bids_q, SUM(CAST(asks_q AS DOUBLE)) AS sum_asks_q
FROM minute, (VALUES (0), (1)) s(k) GROUP BY m - k
""")

SLIDING_DEPTH_BY_UPDATE = _with(f"""
SELECT {_window('m - k', 2)}, "lastUpdateId",
       SUM(CAST(bids_q AS DOUBLE)) AS sum_bids_q, SUM(CAST(asks_q AS DOUBLE)) AS sum_asks_q
FROM minute, (VALUES (0), (1)) s(k) GROUP BY m - k, "lastUpdateId"
""")

COMBINED_SUM = _with("""
SELECT symbol, 1.0 + COALESCE(SUM(CAST(bids_q AS DOUBLE)), 0.0) AS combined
FROM levels GROUP BY symbol
""")

_VWAP = """
  SUM(CASE WHEN bids_p IS NOT NULL AND bids_q IS NOT NULL
           THEN CAST(bids_p AS DOUBLE) * CAST(bids_q AS DOUBLE) END)
  / NULLIF(SUM(CASE WHEN bids_p IS NOT NULL AND bids_q IS NOT NULL
           THEN CAST(bids_q AS DOUBLE) END), 0) AS bids_vwap,
  SUM(CASE WHEN asks_p IS NOT NULL AND asks_q IS NOT NULL
           THEN CAST(asks_p AS DOUBLE) * CAST(asks_q AS DOUBLE) END)
  / NULLIF(SUM(CASE WHEN asks_p IS NOT NULL AND asks_q IS NOT NULL
           THEN CAST(asks_q AS DOUBLE) END), 0) AS asks_vwap
"""

WINDOWED_VWAP = _with(f"""
SELECT {_window('m', 1)}, symbol, {_VWAP}
FROM minute GROUP BY m, symbol
""")

SLIDING_VWAP = _with(f"""
SELECT {_window('m - k', 2)}, symbol, {_VWAP}
FROM minute, (VALUES (0), (1)) s(k) GROUP BY m - k, symbol
""")

ALERT_COUNTS = _with(f"""
SELECT {_window('m', 1)}, symbol,
       CASE WHEN asks_q > 100000 THEN 'sell' ELSE 'buy' END AS status, COUNT(*) AS alerts
FROM minute WHERE bids_q > 100000 OR asks_q > 100000
GROUP BY m, symbol, status
""")

# Streamed windows: only those ending at or before the final watermark,
# M (latest level-row time) minus the delay.
_CLOSED_1 = ("WHERE (m + 1) * 60000000 <= "
             "(SELECT max(epoch_us(\"timestamp\")) FROM levels) - 60000000")
_CLOSED_SLIDE_5 = ("WHERE (m - k + 2) * 60000000 <= "
                   "(SELECT max(epoch_us(\"timestamp\")) FROM levels) - 300000000")

WINDOWED_DEPTH = _with(f"""
SELECT {_window('m', 1)},
       SUM(CAST(bids_q AS DOUBLE)) AS sum_bids_q, SUM(CAST(asks_q AS DOUBLE)) AS sum_asks_q
FROM minute {_CLOSED_1} GROUP BY m
""")

DEPTH_BY_SYMBOL_STREAM = _with(f"""
SELECT {_window('m', 1)}, symbol,
       SUM(CAST(bids_q AS DOUBLE)) AS sum_bids_q, SUM(CAST(asks_q AS DOUBLE)) AS sum_asks_q
FROM minute {_CLOSED_1} GROUP BY m, symbol
""")

VWAP_STREAM = _with(f"""
SELECT {_window('m', 1)}, symbol, {_VWAP}
FROM minute {_CLOSED_1} GROUP BY m, symbol
""")

ALERT_COUNTS_STREAM = _with(f"""
SELECT {_window('m', 1)}, symbol,
       CASE WHEN asks_q > 100000 THEN 'sell' ELSE 'buy' END AS status, COUNT(*) AS alerts
FROM minute {_CLOSED_1} AND (bids_q > 100000 OR asks_q > 100000)
GROUP BY m, symbol, status
""")

COMBINED_SUM_STREAM = _with(f"""
SELECT {_window('m', 1)}, symbol, 1.0 + COALESCE(SUM(CAST(bids_q AS DOUBLE)), 0.0) AS combined
FROM minute {_CLOSED_1} GROUP BY m, symbol
""")

SLIDING_DEPTH_STREAM = _with(f"""
SELECT {_window('m - k', 2)},
       SUM(CAST(bids_q AS DOUBLE)) AS sum_bids_q, SUM(CAST(asks_q AS DOUBLE)) AS sum_asks_q
FROM minute, (VALUES (0), (1)) s(k) {_CLOSED_SLIDE_5} GROUP BY m - k
""")

SLIDING_UPDATE_STREAM = _with(f"""
SELECT {_window('m - k', 2)}, "lastUpdateId",
       SUM(CAST(bids_q AS DOUBLE)) AS sum_bids_q, SUM(CAST(asks_q AS DOUBLE)) AS sum_asks_q
FROM minute, (VALUES (0), (1)) s(k) {_CLOSED_SLIDE_5} GROUP BY m - k, "lastUpdateId"
""")

WINDOW_UPSERT = _with(f"""
SELECT CAST(m * 60000000 AS VARCHAR) AS _id, {_window('m', 1)},
       SUM(CAST(bids_q AS DOUBLE)) AS sum_bids_q, SUM(CAST(asks_q AS DOUBLE)) AS sum_asks_q
FROM minute GROUP BY m
""")

# Distinct records: one per (topic, partition, offset); copies are identical.
_DISTINCT_TYPED = "(SELECT DISTINCT ON (topic, part, off) * FROM typed)"

TOP_OF_BOOK = _with(f"""
SELECT topic, part AS "partition", off AS "offset", symbol, ts AS "timestamp",
       uid AS "lastUpdateId",
       TRY_CAST(bids[1][1] AS FLOAT) AS best_bid, TRY_CAST(bids[1][2] AS FLOAT) AS best_bid_qty,
       TRY_CAST(asks[1][1] AS FLOAT) AS best_ask, TRY_CAST(asks[1][2] AS FLOAT) AS best_ask_qty,
       CAST(TRY_CAST(asks[1][1] AS FLOAT) AS DOUBLE) - CAST(TRY_CAST(bids[1][1] AS FLOAT) AS DOUBLE)
         AS spread,
       (CAST(TRY_CAST(asks[1][1] AS FLOAT) AS DOUBLE)
        + CAST(TRY_CAST(bids[1][1] AS FLOAT) AS DOUBLE)) / 2 AS mid
FROM {_DISTINCT_TYPED} t
WHERE bids IS NOT NULL AND asks IS NOT NULL AND greatest(len(bids), len(asks)) > 0
""")

LEVELS_PER_SNAPSHOT = _with(f"""
SELECT topic, part AS "partition", off AS "offset", symbol, ts AS "timestamp",
       uid AS "lastUpdateId", CAST(len(bids) AS INTEGER) AS n_bids,
       CAST(len(asks) AS INTEGER) AS n_asks,
       CAST(greatest(len(bids), len(asks)) AS INTEGER) AS n_levels
FROM {_DISTINCT_TYPED} t
WHERE bids IS NOT NULL AND asks IS NOT NULL
""")

BAD_LEVEL_ENTRIES = _with(f"""
, entries AS (
  SELECT topic, part, off, 'bid' AS side, CAST(i AS INTEGER) AS level, bids[i + 1] AS e
  FROM {_DISTINCT_TYPED} t, range(len(bids)) r(i)
  WHERE bids IS NOT NULL AND asks IS NOT NULL
  UNION ALL
  SELECT topic, part, off, 'ask', CAST(i AS INTEGER), asks[i + 1]
  FROM {_DISTINCT_TYPED} t, range(len(asks)) r(i)
  WHERE bids IS NOT NULL AND asks IS NOT NULL
)
SELECT topic, part AS "partition", off AS "offset", side, level,
  CASE WHEN e IS NULL THEN 'null_entry' WHEN len(e) < 2 THEN 'short' WHEN len(e) > 2 THEN 'long'
       ELSE 'not_numeric' END AS reason
FROM entries
WHERE e IS NULL OR len(e) <> 2 OR TRY_CAST(e[1] AS FLOAT) IS NULL OR TRY_CAST(e[2] AS FLOAT) IS NULL
""")

_RECORD_VERDICT = """
  CASE WHEN v IS NULL THEN 'null_value'
       WHEN NOT is_obj THEN 'not_json'
       WHEN json_type(j, '$.lastUpdateId') IS NULL AND json_type(j, '$.bids') IS NULL
            AND json_type(j, '$.asks') IS NULL THEN 'not_snapshot'
       WHEN coalesce(json_type(j, '$.bids'), '') <> 'ARRAY'
            OR coalesce(json_type(j, '$.asks'), '') <> 'ARRAY' THEN 'missing_side'
       WHEN uid IS NULL THEN 'bad_update_id'
       ELSE 'ok' END
"""

RECORD_VERDICTS = _with(f"""
SELECT topic, part AS "partition", off AS "offset", symbol, ts AS "timestamp",
       {_RECORD_VERDICT} AS verdict
FROM {_DISTINCT_TYPED} t
""")

VERDICT_COUNTS = _with(f"""
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour, symbol,
       {_RECORD_VERDICT} AS verdict, COUNT(*) AS records
FROM {_DISTINCT_TYPED} t GROUP BY ALL
""")

CAPTURE_LATENCY = r"""
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_log),
h AS (
  SELECT d.*, list_filter(headers, lambda x: x.key = 'received_at'
           AND regexp_full_match(decode(x.value), '[0-9]+'))[1] AS hd
  FROM d
)
SELECT topic, "partition", "offset",
       NULLIF(upper(regexp_replace(decode(key), '^\s+|\s+$', '', 'g')), '') AS symbol,
       "timestamp", to_timestamp(0) + to_milliseconds(TRY_CAST(decode(hd.value) AS BIGINT)) AS captured_at,
       epoch_ms("timestamp") - TRY_CAST(decode(hd.value) AS BIGINT) AS latency_ms
FROM h WHERE hd IS NOT NULL AND TRY_CAST(decode(hd.value) AS BIGINT) IS NOT NULL
"""

LATE_RECORDS = r"""
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_log),
s AS (
  SELECT d.*, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
  FROM d
)
SELECT topic, "partition", "offset",
       NULLIF(upper(regexp_replace(decode(key), '^\s+|\s+$', '', 'g')), '') AS symbol,
       "timestamp", max_seen,
       (epoch_us(max_seen) - epoch_us("timestamp")) / 1000000.0 AS lateness_seconds
FROM s WHERE epoch_us("timestamp") < epoch_us(max_seen) - 60000000
"""

FEED_GAPS = r"""
WITH o AS (
  SELECT feed, symbol, received_at,
         lag(received_at) OVER (PARTITION BY feed ORDER BY received_at, frame_id) AS prev
  FROM feed_frames
)
SELECT feed, symbol, prev AS gap_start, received_at AS gap_end,
       (epoch_us(received_at) - epoch_us(prev)) / 1000000.0 AS gap_seconds
FROM o WHERE prev IS NOT NULL AND epoch_us(received_at) - epoch_us(prev) > 60000000
"""

_FEED_SELECT = """
SELECT frame_id, symbol, channel, payload AS value, received_at AS "timestamp"
FROM feed_frames
WHERE channel = '{ch}' AND symbol IN (SELECT symbol FROM feeds WHERE channel = '{ch}' AND enabled)
"""

FEED_INGEST = _FEED_SELECT.format(ch="depth")
TICKER_INGEST = _FEED_SELECT.format(ch="ticker")
MERGED_FEEDS = FEED_INGEST + " UNION ALL " + TICKER_INGEST

FRAME_VERDICTS = f"""
WITH f AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(CASE WHEN json_valid(payload)
                 THEN payload END) = 'OBJECT' THEN payload END AS j
  FROM feed_frames
)
SELECT frame_id, feed, symbol, channel, received_at,
  CASE WHEN opcode IS DISTINCT FROM 'text' THEN 'not_text'
       WHEN payload IS NULL OR payload = '' THEN 'null_payload'
       WHEN j IS NULL THEN 'not_json'
       WHEN channel = 'ticker' THEN 'ok'
       WHEN channel <> 'depth' THEN 'ok'
       WHEN json_type(j, '$.lastUpdateId') IS NULL AND json_type(j, '$.bids') IS NULL
            AND json_type(j, '$.asks') IS NULL THEN 'not_snapshot'
       WHEN coalesce(json_type(j, '$.bids'), '') <> 'ARRAY'
            OR coalesce(json_type(j, '$.asks'), '') <> 'ARRAY' THEN 'missing_side'
       WHEN coalesce(json_type(j, '$.lastUpdateId'), '') NOT IN ('BIGINT', 'UBIGINT')
            OR TRY_CAST(json_extract_string(j, '$.lastUpdateId') AS BIGINT) IS NULL
            THEN 'bad_update_id'
       ELSE 'ok' END AS verdict
FROM f
"""

_LARGE_ORDER_RUNS = _with(r"""
, snaps AS (
  SELECT * FROM (SELECT DISTINCT ON (topic, part, off) * FROM typed)
  WHERE symbol IS NOT NULL AND bids IS NOT NULL AND asks IS NOT NULL
    AND greatest(len(bids), len(asks)) > 0
),
numbered AS (
  SELECT s.*, row_number() OVER (PARTITION BY symbol ORDER BY ts, part, off) AS idx FROM snaps s
),
entries AS (
  SELECT symbol, idx, ts, part, off, 'bid' AS side, TRY_CAST(e[1] AS FLOAT) AS price,
         TRY_CAST(e[2] AS FLOAT) AS qty
  FROM numbered, unnest(bids) u(e)
  UNION ALL
  SELECT symbol, idx, ts, part, off, 'ask', TRY_CAST(e[1] AS FLOAT), TRY_CAST(e[2] AS FLOAT)
  FROM numbered, unnest(asks) u(e)
),
large AS (
  SELECT symbol, side, price, idx, any_value(ts) AS ts, any_value(part) AS part,
         any_value(off) AS off, max(qty) AS qty
  FROM entries WHERE price IS NOT NULL AND qty > 100000
  GROUP BY symbol, side, price, idx
),
runs AS (
  SELECT l.*, idx - row_number() OVER (PARTITION BY symbol, side, price ORDER BY idx) AS g
  FROM large l
)
""")

LARGE_ORDER_EPISODES = _LARGE_ORDER_RUNS + """
SELECT symbol, side, price, arg_min(part, idx) AS first_partition,
       arg_min(off, idx) AS first_offset, arg_min(ts, idx) AS first_seen,
       arg_max(ts, idx) AS last_seen, COUNT(*) AS snapshots, max(qty) AS max_qty
FROM runs GROUP BY symbol, side, price, g
"""

DEPTH_IMBALANCE = _with(f"""
, near AS (
  SELECT m, symbol, SUM(CAST(bids_q AS DOUBLE)) AS bid_depth, SUM(CAST(asks_q AS DOUBLE)) AS ask_depth
  FROM minute WHERE level < 10 GROUP BY m, symbol
)
SELECT {_window('m', 1)}, symbol, bid_depth, ask_depth,
       (coalesce(bid_depth, 0) - coalesce(ask_depth, 0))
       / NULLIF(coalesce(bid_depth, 0) + coalesce(ask_depth, 0), 0) AS imbalance
FROM near
""")

SPREAD_PROFILE = f"""
WITH tops AS ({TOP_OF_BOOK}),
t AS (SELECT *, floor(epoch_us("timestamp") / 60000000)::BIGINT AS m FROM tops)
SELECT {_window('m', 1)}, symbol, COUNT(*) AS snapshots, AVG(spread) AS avg_spread,
       MAX(spread) AS max_spread, AVG(mid) AS avg_mid,
       arg_max_null(mid, ("timestamp", "partition", "offset")) AS close_mid
FROM t GROUP BY m, symbol
"""

TOPIC_SCAN = "SELECT * FROM topic_log"

DISTINCT_TOPIC_RECORDS = """
SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_log
"""

TOPIC_RECORDS = """
SELECT frame_id, encode(symbol) AS key, encode(payload) AS value,
       [{'key': 'received_at', 'value': encode(CAST(epoch_us(received_at) // 1000 AS VARCHAR))}] AS headers
FROM feed_frames WHERE opcode = 'text' AND payload IS NOT NULL
"""

FEED_RELAY = f"SELECT key, value, headers FROM ({TOPIC_RECORDS})"

WINDOW_SINK_ROUNDTRIP = _with(f"""
SELECT {{'start': to_timestamp(m * 60), 'end': to_timestamp(m * 60 + 60)}} AS window,
       SUM(CAST(bids_q AS DOUBLE)) AS sum_bids_q, SUM(CAST(asks_q AS DOUBLE)) AS sum_asks_q
FROM minute GROUP BY m
""")

CAPTURE_ARCHIVE = r"""
SELECT decode(value) AS value, "timestamp",
       NULLIF(upper(regexp_replace(decode(key), '^\s+|\s+$', '', 'g')), '') AS symbol,
       "partition", "offset", to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_log)
"""

UPDATE_ID_REGRESSIONS = _with("""
, d AS (
  SELECT DISTINCT ON (topic, part, off) topic, part, off, symbol, ts, uid FROM typed
  WHERE symbol IS NOT NULL AND uid IS NOT NULL
),
s AS (SELECT d.*, lag(uid) OVER (PARTITION BY symbol ORDER BY ts, part, off) AS prev FROM d)
SELECT topic, part, off, symbol, ts, uid, prev, prev - uid FROM s WHERE uid < prev
""")

RESTING_ORDER_SURVIVAL = f"""
WITH e AS ({LARGE_ORDER_EPISODES}),
d AS (SELECT *, (epoch_us(last_seen) - epoch_us(first_seen)) / 1000000.0 AS secs FROM e),
b AS (
  SELECT *, CASE WHEN secs <= 0 THEN 0 WHEN secs <= 10 THEN 1 WHEN secs <= 60 THEN 2
                 WHEN secs <= 300 THEN 3 ELSE 4 END AS bucket
  FROM d
)
SELECT symbol, side, bucket, [0.0, 10.0, 60.0, 300.0][bucket + 1] AS max_seconds,
       COUNT(*) AS episodes, SUM(snapshots) AS snapshots, MAX(max_qty) AS max_qty
FROM b GROUP BY symbol, side, bucket
"""

BOOK_RESENDS = _with(f"""
, d AS (
  SELECT DISTINCT ON (topic, part, off) topic, part, off, symbol, ts, uid FROM typed
  WHERE symbol IS NOT NULL AND uid IS NOT NULL
),
s AS (
  SELECT d.*, lag(uid) OVER (PARTITION BY symbol ORDER BY ts, part, off) AS prev,
         floor(epoch_us(ts) / 60000000)::BIGINT AS m
  FROM d
)
SELECT {_window('m', 1)}, symbol, COUNT(*) AS snapshots,
       COUNT(*) FILTER (WHERE uid = prev) AS resends,
       COUNT(*) FILTER (WHERE uid = prev) / COUNT(*) AS resend_share
FROM s GROUP BY m, symbol
""")

CROSSED_BOOKS = f"""
WITH tops AS ({TOP_OF_BOOK}),
t AS (
  SELECT *, floor(epoch_us("timestamp") / 60000000)::BIGINT AS m FROM tops
  WHERE best_bid IS NOT NULL AND best_ask IS NOT NULL
)
SELECT {_window('m', 1)}, symbol, COUNT(*) AS quoted,
       COUNT(*) FILTER (WHERE best_bid >= best_ask) AS crossed,
       MAX(CASE WHEN best_bid >= best_ask
                THEN CAST(best_bid AS DOUBLE) - CAST(best_ask AS DOUBLE) END) AS max_cross
FROM t GROUP BY m, symbol
"""

_EPISODES = """, episodes AS (
  SELECT symbol, side, price, arg_min(part, idx) AS first_part, arg_min(off, idx) AS first_off,
         arg_min(ts, idx) AS first_ts, arg_max(ts, idx) AS last_ts,
         min(idx) AS first_idx, max(idx) AS last_idx
  FROM runs GROUP BY symbol, side, price, g
),
mids AS (
  SELECT symbol, idx, ts, part, off,
         (TRY_CAST(bids[1][1] AS FLOAT)::DOUBLE + TRY_CAST(asks[1][1] AS FLOAT)::DOUBLE) / 2 AS mid
  FROM numbered
)
"""

ORDER_EXITS = _LARGE_ORDER_RUNS + _EPISODES + """, listed AS (
  SELECT symbol, idx, side, min(price) AS lo, max(price) AS hi, list(price) AS prices
  FROM entries WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY symbol, idx, side
)
SELECT e.symbol, e.side, e.price, first_part, first_off, last_ts, n.ts,
       CASE WHEN n.ts IS NULL THEN 'open'
            WHEN list_contains(l.prices, e.price) THEN 'shrunk'
            WHEN l.lo IS NULL OR (e.side = 'ask' AND e.price > l.hi) OR (e.side = 'bid' AND e.price < l.lo)
            THEN 'unseen'
            WHEN (e.side = 'ask' AND e.price < l.lo) OR (e.side = 'bid' AND e.price > l.hi) THEN 'passed'
            ELSE 'pulled' END
FROM episodes e LEFT JOIN numbered n ON n.symbol = e.symbol AND n.idx = e.last_idx + 1
LEFT JOIN listed l ON l.symbol = e.symbol AND l.idx = e.last_idx + 1 AND l.side = e.side
WHERE NOT isnan(e.price)
"""

ALERT_PRICE_MOVES = _LARGE_ORDER_RUNS + _EPISODES + """, moved AS (
  SELECT e.*, (SELECT any_value(mid) FROM mids m WHERE m.symbol = e.symbol AND m.idx = e.first_idx
               AND NOT isnan(mid)) AS mid_first,
         (SELECT arg_max(mid, idx) FROM mids m WHERE m.symbol = e.symbol AND mid IS NOT NULL
          AND NOT isnan(mid) AND m.ts > e.first_ts AND m.ts <= e.first_ts + INTERVAL 1 MINUTE) AS mid_later
  FROM episodes e
)
SELECT symbol, side, price, first_part, first_off, first_ts, mid_first, mid_later,
       CASE WHEN mid_first <> 0 THEN mid_later / mid_first - 1 END
FROM moved
"""

LEVEL_CHURN = _LARGE_ORDER_RUNS + f""", listed AS (
  SELECT DISTINCT symbol, idx, side, price FROM entries WHERE price IS NOT NULL
),
changes AS (
  SELECT coalesce(a.symbol, b.symbol) AS symbol, coalesce(a.idx, b.idx + 1) AS idx,
         COUNT(*) FILTER (WHERE b.idx IS NULL) AS appeared, COUNT(*) FILTER (WHERE a.idx IS NULL) AS vanished
  FROM listed a FULL JOIN listed b
    ON a.symbol = b.symbol AND a.idx = b.idx + 1 AND a.side = b.side AND a.price = b.price
  GROUP BY 1, 2
),
compared AS (
  SELECT n.symbol, floor(epoch_us(n.ts) / 60000000)::BIGINT AS m, c.appeared, c.vanished
  FROM numbered n LEFT JOIN changes c ON c.symbol = n.symbol AND c.idx = n.idx WHERE n.idx > 1
)
SELECT {_window('m', 1)}, symbol, COUNT(*), coalesce(SUM(appeared), 0)::BIGINT, coalesce(SUM(vanished), 0)::BIGINT
FROM compared GROUP BY m, symbol
"""

MINUTE_BOOKS = _with(f"""
, msgs AS (
  SELECT *, coalesce(greatest(len(bids), len(asks)) > 0 AND bids IS NOT NULL AND asks IS NOT NULL, false) AS whole
  FROM (SELECT DISTINCT ON (topic, part, off) * FROM typed) WHERE symbol IS NOT NULL
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, part, off) AS idx,
         floor(epoch_us(ts) / 60000000)::BIGINT AS m
  FROM msgs WHERE whole OR json_extract_string(j, '$.e') = 'depthUpdate'
),
sides_of AS (
  SELECT symbol, idx, 'bid' AS side, CAST(json_extract(j, CASE WHEN whole THEN '$.bids' ELSE '$.b' END) AS JSON[]) AS es
  FROM ordered
  UNION ALL
  SELECT symbol, idx, 'ask', CAST(json_extract(j, CASE WHEN whole THEN '$.asks' ELSE '$.a' END) AS JSON[])
  FROM ordered
),
changed AS (
  SELECT symbol, idx, side, r.i AS place, TRY_CAST(json_extract_string(es[r.i + 1], '$[0]') AS FLOAT) AS price,
         TRY_CAST(json_extract_string(es[r.i + 1], '$[1]') AS FLOAT) AS qty
  FROM sides_of, range(len(es)) r(i)
),
ends AS (
  SELECT symbol, m, max(idx) AS last, (SELECT max(b.idx) FROM ordered b WHERE b.symbol = o.symbol
                                       AND b.whole AND b.m <= o.m) AS base
  FROM ordered o GROUP BY symbol, m
),
books AS (
  SELECT e.m, e.symbol, c.side, c.price, arg_max(c.qty, c.idx * 1000000 + c.place) AS qty
  FROM ends e JOIN changed c ON c.symbol = e.symbol AND c.idx BETWEEN e.base AND e.last
  WHERE c.price IS NOT NULL AND c.qty IS NOT NULL AND NOT isnan(c.price) AND NOT isnan(c.qty)
  GROUP BY e.m, e.symbol, c.side, c.price
)
SELECT {_window('m', 1)}, symbol, side, price, qty FROM books WHERE qty > 0
""")

# The queries on deep books state the same parse over another table.
_DEEP_ENTRIES = _LARGE_ORDER_RUNS.replace("topic_log", "deep_log").replace(
    "WHERE symbol IS NOT NULL AND bids", "WHERE bids").split("numbered AS (")[0] + """
flat AS (
  SELECT topic, part, off, 'bid' AS side, TRY_CAST(e[1] AS FLOAT)::DOUBLE AS price,
         TRY_CAST(e[2] AS FLOAT)::DOUBLE AS qty FROM snaps, unnest(bids) u(e)
  UNION ALL
  SELECT topic, part, off, 'ask', TRY_CAST(e[1] AS FLOAT)::DOUBLE, TRY_CAST(e[2] AS FLOAT)::DOUBLE
  FROM snaps, unnest(asks) u(e)
),
clean AS (SELECT * FROM flat WHERE price IS NOT NULL AND qty IS NOT NULL AND NOT isnan(price) AND NOT isnan(qty)),
tops AS (
  SELECT topic, part, off, symbol, ts, TRY_CAST(bids[1][1] AS FLOAT)::DOUBLE AS bid,
         TRY_CAST(asks[1][1] AS FLOAT)::DOUBLE AS ask, (bid + ask) / 2 AS mid
  FROM snaps
)
"""

FILL_COST = _DEEP_ENTRIES + """, filled AS (
  SELECT *, sum(qty) OVER (PARTITION BY topic, part, off, side ORDER BY CASE side WHEN 'ask' THEN price ELSE -price END,
                           qty ROWS UNBOUNDED PRECEDING) AS upto
  FROM clean WHERE qty > 0
),
paid AS (
  SELECT topic, part, off, side, CASE WHEN max(upto) >= 100000 THEN
         sum(price * greatest(least(qty, 100000 - (upto - qty)), 0)) / 100000 END AS unit
  FROM filled GROUP BY topic, part, off, side
)
SELECT t.topic, t.part, t.off, t.symbol, t.ts, b.unit, s.unit,
       CASE WHEN s.unit <> 0 THEN b.unit / s.unit - 1 END
FROM tops t LEFT JOIN paid b ON (b.topic, b.part, b.off, b.side) = (t.topic, t.part, t.off, 'ask')
LEFT JOIN paid s ON (s.topic, s.part, s.off, s.side) = (t.topic, t.part, t.off, 'bid')
"""

DEPTH_NEAR_MID = _DEEP_ENTRIES + f""", priced AS (
  SELECT *, floor(epoch_us(ts) / 60000000)::BIGINT AS m FROM tops WHERE mid > 0 AND NOT isnan(mid)
),
bands AS (SELECT unnest([10, 50, 100, 200]) AS bp),
near AS (
  SELECT p.m, p.symbol, b.bp, p.topic, p.part, p.off,
         coalesce(sum(qty) FILTER (WHERE side = 'bid' AND abs(price - mid) <= mid * (bp / 10000.0::DOUBLE)), 0) AS bq,
         coalesce(sum(qty) FILTER (WHERE side = 'ask' AND abs(price - mid) <= mid * (bp / 10000.0::DOUBLE)), 0) AS aq
  FROM priced p CROSS JOIN bands b LEFT JOIN clean c ON (c.topic, c.part, c.off) = (p.topic, p.part, p.off)
  GROUP BY ALL
)
SELECT {_window('m', 1)}, symbol, bp, COUNT(*), SUM(bq) / COUNT(*), SUM(aq) / COUNT(*)
FROM near GROUP BY m, symbol, bp
"""

QUOTE_GAP = _DEEP_ENTRIES + """, quoted AS (
  SELECT *, left(symbol, -4) AS coin, right(symbol, 4) AS quote FROM tops
  WHERE mid IS NOT NULL AND NOT isnan(mid) AND length(symbol) > 4
),
pairs AS (
  SELECT a.*, (SELECT arg_max(struct_pack(ts := b.ts, mid := b.mid, bid := b.bid, ask := b.ask), (b.ts, b.part, b.off))
               FROM quoted b WHERE b.coin = a.coin AND b.quote = 'USDV' AND b.ts <= a.ts
               AND b.ts >= a.ts - INTERVAL 1 MINUTE) AS o
  FROM quoted a WHERE a.quote = 'USDQ'
)
SELECT topic, part, off, coin, ts, o.ts, CASE WHEN o.mid <> 0 THEN mid / o.mid - 1 END,
       CASE WHEN o.ts IS NOT NULL THEN greatest(bid - o.ask, o.bid - ask) END
FROM pairs
"""

TICKER_BARS = f"""
WITH t AS (
  SELECT *, floor(epoch_us("timestamp") / 60000000)::BIGINT AS m,
         CASE WHEN json_valid(value) THEN value END AS j
  FROM ({TICKER_INGEST})
),
p AS (
  SELECT *, TRY_CAST(json_extract_string(j, '$.c') AS DOUBLE) AS c FROM t
  WHERE json_extract_string(j, '$.e') = '24hrTicker' AND json_type(j, '$.c') = 'VARCHAR'
)
SELECT {_window('m', 1)}, symbol, arg_min(c, ("timestamp", frame_id)), max(c), min(c),
       arg_max(c, ("timestamp", frame_id)), COUNT(*)
FROM p WHERE isfinite(c) GROUP BY m, symbol
"""

REFERENCE_SQL = {
    "order_exits": ORDER_EXITS,
    "alert_price_moves": ALERT_PRICE_MOVES,
    "level_churn": LEVEL_CHURN,
    "minute_books": MINUTE_BOOKS,
    "fill_cost": FILL_COST,
    "depth_near_mid": DEPTH_NEAR_MID,
    "quote_gap": QUOTE_GAP,
    "ticker_bars": TICKER_BARS,
    "crossed_books": CROSSED_BOOKS,
    "book_resends": BOOK_RESENDS,
    "resting_order_survival": RESTING_ORDER_SURVIVAL,
    "update_id_regressions": UPDATE_ID_REGRESSIONS,
    "topic_scan": TOPIC_SCAN,
    "distinct_topic_records": DISTINCT_TOPIC_RECORDS,
    "topic_records": TOPIC_RECORDS,
    "feed_relay": FEED_RELAY,
    "relay_restart": FEED_RELAY,
    "window_sink_roundtrip": WINDOW_SINK_ROUNDTRIP,
    "capture_archive": CAPTURE_ARCHIVE,
    "depth_imbalance": DEPTH_IMBALANCE,
    "spread_profile": SPREAD_PROFILE,
    "decode_records": DECODE_RECORDS,
    "book_levels": BOOK_LEVELS,
    "large_levels": LARGE_LEVELS,
    "side_labels": SIDE_LABELS,
    "large_orders": LARGE_ORDERS,
    "large_order_alerts": LARGE_ORDERS,
    "alerts_restart": LARGE_ORDERS,
    "throttled_alerts": LARGE_ORDERS,
    "alert_sink_roundtrip": LARGE_ORDERS,
    "symbol_alerts": SYMBOL_ALERTS,
    "alert_backfill": SYMBOL_ALERTS,
    "tumbling_depth": TUMBLING_DEPTH,
    "depth_by_symbol": DEPTH_BY_SYMBOL,
    "depth_backfill": DEPTH_BY_SYMBOL,
    "depth_by_level": DEPTH_BY_LEVEL,
    "sliding_depth": SLIDING_DEPTH,
    "sliding_depth_by_update": SLIDING_DEPTH_BY_UPDATE,
    "combined_sum": COMBINED_SUM,
    "windowed_vwap": WINDOWED_VWAP,
    "sliding_vwap": SLIDING_VWAP,
    "alert_counts": ALERT_COUNTS,
    "windowed_depth": WINDOWED_DEPTH,
    "depth_restart": WINDOWED_DEPTH,
    "depth_by_symbol_stream": DEPTH_BY_SYMBOL_STREAM,
    "vwap_stream": VWAP_STREAM,
    "alert_counts_stream": ALERT_COUNTS_STREAM,
    "combined_sum_stream": COMBINED_SUM_STREAM,
    "sliding_depth_stream": SLIDING_DEPTH_STREAM,
    "sliding_update_stream": SLIDING_UPDATE_STREAM,
    "window_upsert": WINDOW_UPSERT,
    "top_of_book": TOP_OF_BOOK,
    "levels_per_snapshot": LEVELS_PER_SNAPSHOT,
    "bad_level_entries": BAD_LEVEL_ENTRIES,
    "record_verdicts": RECORD_VERDICTS,
    "verdict_counts": VERDICT_COUNTS,
    "capture_latency": CAPTURE_LATENCY,
    "late_records": LATE_RECORDS,
    "feed_gaps": FEED_GAPS,
    "feed_ingest": FEED_INGEST,
    "feed_ingest_stream": FEED_INGEST,
    "ticker_ingest": TICKER_INGEST,
    "merged_feeds": MERGED_FEEDS,
    "frame_verdicts": FRAME_VERDICTS,
    "large_order_episodes": LARGE_ORDER_EPISODES,
}
