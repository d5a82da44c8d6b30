"""Order-dependent operators: feed outages, late records, update-id drops,
book resends, level churn and resting-order episodes.

Each of these needs rows in order within a key (a feed, a topic
partition, a symbol), and one such key may hold a large share of all
rows.  None of them sorts a whole key in one task: rows are first cut
into blocks bounded by rows (``in_blocks``) or offsets, the per-row work
is done inside blocks, and only one summary row per block is carried
across blocks, where the ordered pass is short.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthflow.functions.columns import flat_window, seconds_between, to_float32
from depthflow.operators.alerts import LARGE_ORDER_THRESHOLD
from depthflow.operators.book import drop_copies
from depthflow.session import cut_lineage

OFFSET_BLOCK = 1 << 20
SNAPSHOT_ORDER = ["timestamp", "partition", "offset"]


def in_blocks(rows: DataFrame, key: Sequence[str], order: Sequence[str], path: str | None = None) -> DataFrame:
    """Add ``_block``, a number that rises with ``key`` and then ``order``.

    A block is one range partition, so its size follows from the number of
    rows and not from how they spread over keys or time.  The result is
    written to the new folder ``path``, by default to the checkpoint folder,
    because range bounds are sampled anew whenever a plan runs.
    """
    blocks = rows.repartitionByRange(*key, *order).withColumn("_block", F.spark_partition_id())
    if path is None:
        return cut_lineage(blocks)
    blocks.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def feed_gaps(frames: DataFrame, max_gap_seconds: float = 60.0) -> DataFrame:
    """Outages per feed: consecutive frames more than ``max_gap_seconds`` apart.

    No such gap fits between two frames of one time bucket of that length,
    so the first and last frame of every bucket are all that is compared.
    """
    limit_us = int(round(max_gap_seconds * 1_000_000))
    buckets = frames.groupBy("feed", F.floor(F.unix_micros("received_at") / limit_us).alias("_b")).agg(
        F.min("received_at").alias("gap_end"), F.max("received_at").alias("_last"),
        F.min_by("symbol", "received_at").alias("symbol"))
    by_feed = Window.partitionBy("feed").orderBy("_b")
    gaps = buckets.withColumn("gap_start", F.lag("_last").over(by_feed))
    return (gaps.where(F.unix_micros("gap_end") - F.unix_micros("gap_start") > limit_us)
            .select("feed", "symbol", "gap_start", "gap_end",
                    seconds_between("gap_end", "gap_start").alias("gap_seconds")))


def prior_max(rows: DataFrame, key: Sequence[str], order: Sequence[str], bucket: Column,
              value: str, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` among earlier rows of the same key.

    Earlier means before in ``order``; ``bucket`` must be monotone in it.
    The result is the larger of the running maximum inside the row's bucket
    and the maximum over the key's earlier buckets, which come from one
    summary row per bucket, so no task holds a whole key.  Null for the
    first row of a key.
    """
    b = rows.withColumn("_bucket", bucket)
    summary = b.groupBy(*key, "_bucket").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    before = summary.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(key)],
                            F.col("_bucket").alias("_sb"),
                            F.max("_bmax").over(earlier).alias("_before"))
    inside = Window.partitionBy(*key, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = b.withColumn("_inside", F.max(value).over(inside))
    same = [ranked[k].eqNullSafe(before[f"_key{i}"]) for i, k in enumerate(key)]
    joined = ranked.join(before, [*same, ranked["_bucket"] == before["_sb"]], "left")
    return (joined.withColumn(name, F.greatest("_inside", "_before"))
            .drop("_bucket", "_sb", "_inside", "_before", *[f"_key{i}" for i in range(len(key))]))


def prior_value(rows: DataFrame, key: Sequence[str], order: Sequence[str], bucket: Column,
                value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the previous row of the same key in ``order``.

    Inside a bucket it is a ``lag``; the first row of a bucket takes the last
    value of the key's previous non-empty bucket, from one summary row per
    bucket.  ``bucket`` must be monotone in ``order``.  Null for the first
    row of a key.
    """
    b = rows.withColumn("_bucket", bucket)
    last = F.max_by(F.col(value), F.struct(*order))
    summary = b.groupBy(*key, "_bucket").agg(last.alias("_blast"))
    earlier = Window.partitionBy(*key).orderBy("_bucket")
    before = summary.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(key)],
                            F.col("_bucket").alias("_sb"),
                            F.lag("_blast").over(earlier).alias("_before"))
    inside = Window.partitionBy(*key, "_bucket").orderBy(*order)
    ranked = (b.withColumn("_inside", F.lag(value).over(inside))
              .withColumn("_first", F.row_number().over(inside) == 1))
    same = [ranked[k].eqNullSafe(before[f"_key{i}"]) for i, k in enumerate(key)]
    joined = ranked.join(before, [*same, ranked["_bucket"] == before["_sb"]], "left")
    return (joined.withColumn(name, F.when(F.col("_first"), F.col("_before"))
                              .otherwise(F.col("_inside")))
            .drop("_bucket", "_sb", "_inside", "_before", "_first",
                  *[f"_key{i}" for i in range(len(key))]))


def last_known(rows: DataFrame, key: Sequence[str], order: Sequence[str], bucket: Column,
               value: str, name: str) -> DataFrame:
    """Add ``name``: the newest non-null ``value`` of the same key up to and with each row.

    ``bucket`` must be monotone in ``order``, as for ``prior_value``.
    """
    b = rows.withColumn("_bucket", bucket)
    newest = F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*order)))
    summary = b.groupBy(*key, "_bucket").agg(newest.alias("_newest"))
    earlier = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    before = summary.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(key)],
                            F.col("_bucket").alias("_sb"),
                            F.last("_newest", ignorenulls=True).over(earlier).alias("_before"))
    inside = Window.partitionBy(*key, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)
    ranked = b.withColumn("_inside", F.last(value, ignorenulls=True).over(inside))
    same = [ranked[k].eqNullSafe(before[f"_key{i}"]) for i, k in enumerate(key)]
    joined = ranked.join(before, [*same, ranked["_bucket"] == before["_sb"]], "left")
    return (joined.withColumn(name, F.coalesce("_inside", "_before"))
            .drop("_bucket", "_sb", "_inside", "_before", *[f"_key{i}" for i in range(len(key))]))


def as_of(points: DataFrame, quotes: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name`` to ``points``: the newest quote of the same key at or before ``at``.

    Both tables have ``key`` and ``at``; ``quotes`` also has ``tie``, which
    decides between quotes of one time, and ``quote``, the value taken.
    Null where no quote is old enough.
    """
    both = (quotes.select(key, "at", "tie", "quote")
            .unionByName(points.select(key, "at", F.struct(*points.columns).alias("_point")),
                         allowMissingColumns=True)
            # A quote of the very time of a point comes before it.
            .withColumn("_is_point", F.col("_point").isNotNull()))
    order = ["at", "_is_point", "tie"]
    known = last_known(in_blocks(both, [key], order), [key], order, F.col("_block"), "quote", name)
    return known.where("_is_point").select("_point.*", name)


def _identified(snaps: DataFrame, copies: bool) -> DataFrame:
    """Snapshots with a symbol and an update id, and the id before each, as ``_previous``."""
    s = drop_copies(snaps.where(F.col("symbol").isNotNull() & F.col("lastUpdateId").isNotNull())
                    .select("topic", "partition", "offset", "symbol", "timestamp",
                            "lastUpdateId"), copies)
    return prior_value(in_blocks(s, ["symbol"], SNAPSHOT_ORDER), ["symbol"], SNAPSHOT_ORDER,
                       F.col("_block"), "lastUpdateId", "_previous")


def book_resends(snaps: DataFrame, size: str = "1 minute", copies: bool = False) -> DataFrame:
    """Unchanged books sent again, per time window and pair.

    A pair's snapshots are its records with a non-null symbol and update
    id, in (timestamp, partition, offset) order.  A snapshot is a resend
    when its update id equals that of the pair's previous snapshot.  Per
    window: snapshots, resends and their share.
    """
    resend = F.coalesce(F.col("lastUpdateId") == F.col("_previous"), F.lit(False))
    out = _identified(snaps, copies).groupBy(F.window("timestamp", size).alias("window"), "symbol").agg(
        F.count(F.lit(1)).alias("snapshots"), F.count(F.when(resend, 1)).alias("resends"))
    return out.select(*flat_window(), "symbol", "snapshots", "resends",
                      (F.col("resends") / F.col("snapshots")).alias("resend_share"))


def late_records(records: DataFrame, delay_seconds: float = 60.0,
                 block: int = OFFSET_BLOCK, copies: bool = False) -> DataFrame:
    """Records more than ``delay_seconds`` behind what their partition already delivered.

    ``max_seen`` is the greatest timestamp at lower offsets of the same
    (topic, partition), computed per block of ``block`` offsets plus one
    summary row per block (see ``prior_max``).  A copy cannot make its own
    record late, so ``copies`` are dropped among the few late rows only.
    """
    r = records.select("topic", "partition", "offset", "symbol", "timestamp")
    seen = prior_max(r, ["topic", "partition"], ["offset"], F.floor(F.col("offset") / block),
                     "timestamp", "max_seen")
    delay_us = int(round(delay_seconds * 1_000_000))
    late = seen.where(F.unix_micros("timestamp") < F.unix_micros("max_seen") - F.lit(delay_us))
    return drop_copies(late, copies).select(
        "topic", "partition", "offset", "symbol", "timestamp", "max_seen",
        seconds_between("max_seen", "timestamp").alias("lateness_seconds"))


def update_id_regressions(snaps: DataFrame, copies: bool = False) -> DataFrame:
    """Snapshots whose update id is below that of the pair's previous snapshot.

    Input: snapshots with ``topic``.  A pair's snapshots are its records
    with a non-null symbol and update id, ordered by (timestamp, partition,
    offset).  Ids only rise at the exchange, so a drop shows that a relay
    sent an old book, as after a reconnect.  ``behind`` is the difference.
    """
    dropped = _identified(snaps, copies).where(F.col("lastUpdateId") < F.col("_previous"))
    return dropped.select("topic", "partition", "offset", "symbol", "timestamp", "lastUpdateId",
                          F.col("_previous").alias("previous_id"),
                          (F.col("_previous") - F.col("lastUpdateId")).alias("behind"))


def _prices(side: str) -> Column:
    """The non-null 32-bit prices listed on one side."""
    return F.filter(F.transform(F.col(side), lambda e: to_float32(F.get(e, F.lit(0)))),
                    lambda p: p.isNotNull())


def _yields_levels() -> Column:
    return (F.col("bids").isNotNull() & F.col("asks").isNotNull()
            & (F.greatest(F.size("bids"), F.size("asks")) > 0))


def level_churn(snaps: DataFrame, size: str = "1 minute", copies: bool = False) -> DataFrame:
    """Price levels that appear and vanish between a pair's consecutive snapshots.

    Input: snapshots with ``topic``.  A level is a side and a 32-bit price,
    whatever its quantity.  Each snapshot but a pair's first is compared
    with the one before it and counts in its own window.
    """
    s = drop_copies(snaps.where(F.col("symbol").isNotNull() & _yields_levels()).select(
        "topic", "partition", "offset", "symbol", "timestamp",
        F.struct(F.array_distinct(_prices("bids")).alias("bid"),
                 F.array_distinct(_prices("asks")).alias("ask")).alias("_levels")), copies)
    s = prior_value(in_blocks(s, ["symbol"], SNAPSHOT_ORDER), ["symbol"], SNAPSHOT_ORDER,
                    F.col("_block"), "_levels", "_previous")

    def only_in(one: str, other: str) -> Column:
        return (F.size(F.array_except(f"{one}.bid", f"{other}.bid"))
                + F.size(F.array_except(f"{one}.ask", f"{other}.ask")))

    churn = s.where(F.col("_previous").isNotNull()).groupBy(
        F.window("timestamp", size).alias("window"), "symbol").agg(
        F.count(F.lit(1)).alias("snapshots"), F.sum(only_in("_levels", "_previous")).alias("appeared"),
        F.sum(only_in("_previous", "_levels")).alias("vanished"))
    return churn.select(*flat_window(), "symbol", "snapshots", "appeared", "vanished")


def sequence_numbers(rows: DataFrame, key: Sequence[str], order: Sequence[str],
                     bucket: Column, name: str = "seq") -> DataFrame:
    """Number rows 1, 2, ... per ``key`` in ``order``, without sorting a key in one task.

    ``bucket`` must be monotone in ``order`` (e.g. the hour of a timestamp
    that leads the order).  Rows are numbered inside (key, bucket), and
    each bucket is shifted by the row count of the key's earlier buckets,
    taken from one summary row per bucket.
    """
    b = rows.withColumn("_bucket", bucket)
    counts = b.groupBy(*key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    shift = counts.select(*key, "_bucket",
                          F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_shift"))
    shift = shift.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(key)],
                         F.col("_bucket").alias("_sb"), "_shift")
    inside = Window.partitionBy(*key, "_bucket").orderBy(*order)
    ranked = b.withColumn("_rn", F.row_number().over(inside))
    # Keys are matched null-safely, so a null key is numbered like any other.
    same = [ranked[k].eqNullSafe(shift[f"_key{i}"]) for i, k in enumerate(key)]
    numbered = ranked.join(shift, [*same, ranked["_bucket"] == shift["_sb"]], "left")
    return (numbered.withColumn(name, F.col("_shift") + F.col("_rn"))
            .drop("_bucket", "_rn", "_sb", "_shift", *[f"_key{i}" for i in range(len(key))]))


def _large_entries(arr: str, side: str, threshold: float) -> Column:
    entries = F.transform(F.col(arr), lambda e: F.struct(
        F.lit(side).alias("side"),
        to_float32(F.get(e, F.lit(0))).alias("price"),
        to_float32(F.get(e, F.lit(1))).alias("qty")))
    return F.filter(entries, lambda s: s["price"].isNotNull()
                    & F.coalesce(s["qty"] > F.lit(threshold), F.lit(False)))


def large_entries(snaps: DataFrame, threshold: float = LARGE_ORDER_THRESHOLD, **extra: Column) -> DataFrame:
    """Snapshots that yield level rows, reduced to position, ``_large`` entries and ``extra`` columns."""
    return snaps.where(_yields_levels()).select(
        "topic", "symbol", *SNAPSHOT_ORDER,
        F.concat(_large_entries("bids", "bid", threshold),
                 _large_entries("asks", "ask", threshold)).alias("_large"),
        *[column.alias(name) for name, column in extra.items()])


def numbered_snapshots(snaps: DataFrame, threshold: float = LARGE_ORDER_THRESHOLD,
                       copies: bool = False, **extra: Column) -> DataFrame:
    """Snapshots of each symbol numbered in order as ``_idx``, with their ``_large`` entries.

    Input: snapshots with ``topic``; ``copies`` drops capture copies once
    each record is reduced to its large entries and the ``extra`` columns.
    """
    return numbered(large_entries(snaps.where(F.col("symbol").isNotNull()), threshold, **extra), copies)


def numbered(s: DataFrame, copies: bool = False, path: str | None = None) -> DataFrame:
    """Number the snapshots of each symbol in order as ``_idx``; ``path`` is that of ``in_blocks``."""
    s = in_blocks(drop_copies(s, copies).drop("topic"), ["symbol"], SNAPSHOT_ORDER, path)
    return sequence_numbers(s, ["symbol"], SNAPSHOT_ORDER, F.col("_block"), "_idx").drop("_block")


def large_order_episodes(snaps: DataFrame, threshold: float = LARGE_ORDER_THRESHOLD,
                         chunk: int = 4096, copies: bool = False) -> DataFrame:
    """Resting large orders: runs of consecutive snapshots with a large entry
    at the same side and 32-bit price.

    Input: snapshots with ``topic``, capture copies included if ``copies``
    is set.  A symbol's snapshots are its records that yield level rows, numbered in order of
    (timestamp, partition, offset).  Large entries are picked out inside
    each row with higher-order functions, so clean levels are never
    exploded.  Runs are found per (symbol, side, price) first inside
    chunks of ``chunk`` snapshot numbers; runs at a chunk boundary are then
    joined across chunks in a short ordered pass.
    """
    return episodes_of(numbered_snapshots(snaps, threshold, copies), chunk).select(*EPISODE_COLUMNS)


EPISODE_COLUMNS = ["symbol", "side", "price", "first_partition", "first_offset", "first_seen",
                   "last_seen", "snapshots", "max_qty"]


def episodes_of(s: DataFrame, chunk: int = 4096) -> DataFrame:
    """Episodes in numbered snapshots, with the numbers of their first and last snapshot."""
    pos = F.struct(*SNAPSHOT_ORDER, "_idx")
    members = (s.select("symbol", "_idx", pos.alias("_pos"), F.inline("_large"))
               .groupBy("symbol", "side", "price", "_idx")
               .agg(F.max("qty").alias("qty"), F.first("_pos").alias("_pos")))
    return runs_of(members, ["symbol", "side", "price"], chunk)


def runs_of(members: DataFrame, keys: Sequence[str], chunk: int = 4096) -> DataFrame:
    """Join rows of ``keys`` with consecutive snapshot numbers to runs.

    ``members`` has one row per key and snapshot that holds it: ``_idx``,
    ``_pos`` (its position and number) and ``qty``.  ``max_qty`` is the largest
    of a run, ``first_max_qty`` that of its first snapshot.
    """
    members = members.withColumn("_chunk", F.floor(F.col("_idx") / chunk))
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy("_idx")
    local = (members.withColumn("_g", F.col("_idx") - F.row_number().over(in_chunk))
             .groupBy(*keys, "_chunk", "_g")
             .agg(F.min("_idx").alias("_lo"), F.max("_idx").alias("_hi"),
                  F.count(F.lit(1)).alias("_n"), F.max("qty").alias("_mq"),
                  F.min_by("qty", "_idx").alias("first_max_qty"),
                  F.min_by("_pos", "_idx").alias("_first"),
                  F.max_by("_pos", "_idx").alias("_last")))
    # A run that touches neither end of its chunk is a whole episode.  Only
    # runs at a chunk boundary can join runs of other chunks; there are at
    # most two per chunk and price, so the ordered pass over them is short.
    first_idx = F.col("_chunk") * chunk
    at_edge = (F.col("_lo") == first_idx) | (F.col("_hi") == first_idx + (chunk - 1))
    inner = local.where(~at_edge).select(*keys, "_n", "_mq", "first_max_qty", "_first", "_last")
    ordered = Window.partitionBy(*keys).orderBy("_lo")
    starts = F.coalesce(F.lag("_hi").over(ordered) + 1 != F.col("_lo"), F.lit(True))
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    edges = (local.where(at_edge)
             .withColumn("_start", starts.cast("int"))
             .withColumn("_episode", F.sum("_start").over(running))
             .groupBy(*keys, "_episode").agg(
                 F.sum("_n").alias("_n"), F.max("_mq").alias("_mq"),
                 F.min_by("first_max_qty", "_lo").alias("first_max_qty"),
                 F.min_by("_first", "_lo").alias("_first"), F.max_by("_last", "_hi").alias("_last"))
             .drop("_episode"))
    episodes = (inner.unionByName(edges)
                .withColumnRenamed("_n", "snapshots").withColumnRenamed("_mq", "max_qty"))
    return episodes.select(
        *keys,
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        F.col("_first.timestamp").alias("first_seen"),
        F.col("_last.timestamp").alias("last_seen"),
        "snapshots", "max_qty", "first_max_qty",
        F.col("_first._idx").alias("first_idx"), F.col("_last._idx").alias("last_idx"))


def _finite_mid() -> Column:
    """Mid of the best prices, null unless it is a number above 0."""
    best = lambda side: to_float32(F.get(F.get(side, F.lit(0)), F.lit(0))).cast("double")
    mid = (best("bids") + best("asks")) / 2
    return F.when((mid > 0) & (mid < float("inf")), mid)


def _exits(snaps: DataFrame, threshold: float, copies: bool) -> tuple[DataFrame, DataFrame]:
    """Numbered snapshots with ``mid``, and their episodes with ``outcome``, ``ended_at`` and ``mid_ended``."""
    listed = lambda side: F.filter(_prices(side), lambda p: ~F.isnan(p))
    s = numbered_snapshots(snaps, threshold, copies, bid=listed("bids"), ask=listed("asks"), mid=_finite_mid())
    episodes = episodes_of(s).where(~F.isnan("price"))
    following = s.select("symbol", (F.col("_idx") - 1).alias("last_idx"),
                         F.col("timestamp").alias("ended_at"), "bid", "ask", F.col("mid").alias("mid_ended"))
    ended = episodes.join(following, ["symbol", "last_idx"], "left")
    is_bid = F.col("side") == "bid"
    prices = F.when(is_bid, F.col("bid")).otherwise(F.col("ask"))
    below, above = F.col("price") < F.array_min(prices), F.col("price") > F.array_max(prices)
    outcome = (F.when(F.col("ended_at").isNull(), "open")
               .when(F.array_contains(prices, F.col("price")), "shrunk")
               .when((F.size(prices) == 0) | F.when(is_bid, below).otherwise(above), "unseen")
               .when(F.when(is_bid, above).otherwise(below), "passed")
               .otherwise("pulled"))
    return s, ended.withColumn("outcome", outcome).drop("bid", "ask")


def order_exits(snaps: DataFrame, threshold: float = LARGE_ORDER_THRESHOLD,
                copies: bool = False) -> DataFrame:
    """How each large resting order ended, judged by the pair's next snapshot.

    ``open``: there is no next snapshot.  ``shrunk``: the price is still
    listed.  ``unseen``: the side lists nothing, or the price lies beyond its
    worst price.  ``passed``: the price lies ahead of the best one, so the
    market went through it.  ``pulled``: the order left a price that the
    book still covers.
    """
    return _exits(snaps, threshold, copies)[1].select(
        "symbol", "side", "price", "first_partition", "first_offset", "last_seen", "ended_at", "outcome")


def bluff_orders(snaps: DataFrame, threshold: float = LARGE_ORDER_THRESHOLD, horizon: str = "1 minute",
                 copies: bool = False) -> DataFrame:
    """Large orders that were pulled after the price had moved the way they push.

    A large bid pushes the price up, a large ask down.  ``push`` is the move
    of the mid price that way, from the order's first snapshot to the one
    that ended it.  ``rebound`` is how far the price came back by the last
    snapshot within ``horizon`` after that; null if there is none.
    """
    s, exits = _exits(snaps, threshold, copies)
    mids = s.where(F.col("mid").isNotNull())
    first = mids.select("symbol", F.col("_idx").alias("first_idx"), F.col("mid").alias("mid_first"))
    direction = F.when(F.col("side") == "bid", 1.0).otherwise(-1.0)
    pushed = (exits.where("outcome = 'pulled'").join(first, ["symbol", "first_idx"])
              .withColumn("push", direction * (F.col("mid_ended") / F.col("mid_first") - 1)).where("push > 0")
              .withColumn("at", F.col("ended_at") + F.expr(f"INTERVAL {horizon}")))
    quotes = mids.select("symbol", F.col("timestamp").alias("at"), F.struct("partition", "offset").alias("tie"),
                         F.struct("timestamp", "mid").alias("quote"))
    back = direction * (1 - F.col("_later.mid") / F.col("mid_ended"))
    return as_of(pushed, quotes, "symbol", "_later").select(
        "symbol", "side", "price", "first_partition", "first_offset", "first_seen", "ended_at", "push",
        F.when(F.col("_later.timestamp") > F.col("ended_at"), back).alias("rebound"))


def alert_price_moves(snaps: DataFrame, threshold: float = LARGE_ORDER_THRESHOLD,
                      horizon: str = "1 minute", copies: bool = False) -> DataFrame:
    """How far the mid price moves within ``horizon`` after a large order first appears.

    ``mid_first`` is the mid of the order's first snapshot and ``mid_later``
    that of the pair's last snapshot after it within the horizon.
    """
    best = lambda side: to_float32(F.get(F.get(side, F.lit(0)), F.lit(0))).cast("double")
    s = numbered_snapshots(snaps, threshold, copies, mid=(best("bids") + best("asks")) / 2)
    mids = s.where(F.col("mid").isNotNull() & ~F.isnan("mid"))
    first = mids.select("symbol", F.col("_idx").alias("first_idx"), F.col("mid").alias("mid_first"))
    episodes = (episodes_of(s).join(first, ["symbol", "first_idx"], "left")
                .withColumn("at", F.col("first_seen") + F.expr(f"INTERVAL {horizon}")))
    quotes = mids.select("symbol", F.col("timestamp").alias("at"), F.struct("partition", "offset").alias("tie"),
                         F.struct("timestamp", "mid").alias("quote"))
    later = as_of(episodes, quotes, "symbol", "_later").withColumn(
        "mid_later", F.when(F.col("_later.timestamp") > F.col("first_seen"), F.col("_later.mid")))
    move = F.when(F.col("mid_first") != 0, F.col("mid_later") / F.col("mid_first") - 1)
    return later.select("symbol", "side", "price", "first_partition", "first_offset", "first_seen",
                        "mid_first", "mid_later", move.alias("move"))


# Upper bounds, in seconds, of the episode-duration buckets: a single
# snapshot, under 10 s, under 1 min, under 5 min, and longer.
SURVIVAL_BUCKETS = (0.0, 10.0, 60.0, 300.0)


def survival_profile(episodes: DataFrame, bounds: Sequence[float] = SURVIVAL_BUCKETS) -> DataFrame:
    """How long large resting orders last, per symbol, side and duration bucket.

    An episode's duration is last_seen - first_seen in seconds.  The bucket
    is the index of the first bound the duration does not exceed (one past
    the last bound when it exceeds them all); ``max_seconds`` is that bound,
    null for the open-ended bucket.  Per bucket: episodes, the snapshots
    they span, and the largest quantity seen.
    """
    duration = seconds_between("last_seen", "first_seen")
    bucket = F.lit(len(bounds))
    for i in reversed(range(len(bounds))):
        bucket = F.when(duration <= F.lit(bounds[i]), F.lit(i)).otherwise(bucket)
    upper = F.element_at(F.array(*[F.lit(float(b)) for b in bounds]), F.col("bucket") + 1)
    out = (episodes.withColumn("bucket", bucket)
           .groupBy("symbol", "side", "bucket")
           .agg(F.count(F.lit(1)).alias("episodes"), F.sum("snapshots").alias("snapshots"),
                F.max("max_qty").alias("max_qty")))
    return out.select("symbol", "side", "bucket",
                      F.when(F.col("bucket") < len(bounds), upper).alias("max_seconds"),
                      "episodes", "snapshots", "max_qty")
