"""Compact histories of order books, and averages that fade with time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthflow.functions.columns import to_float32
from depthflow.operators.book import drop_copies
from depthflow.operators.sequences import (
    SNAPSHOT_ORDER, in_blocks, large_entries, numbered, runs_of,
)

# Half-lives per period of the fading average.  What is two periods old has
# no weight left that a double could hold.
PERIOD_HALF_LIVES = 500


def _entries(field: str, side: str) -> Column:
    typed = F.transform(F.col(field), lambda e, i: F.struct(
        F.lit(side).alias("side"), to_float32(F.get(e, F.lit(0))).alias("price"), i.alias("place"),
        to_float32(F.get(e, F.lit(1))).alias("quantity")))
    number = lambda c: c.isNotNull() & ~F.isnan(c)
    return F.filter(typed, lambda e: number(e["price"]) & number(e["quantity"]))


def _last_listed(book: str) -> Column:
    """The last entry of each side and price in a sorted book."""
    def last(entry: Column, i: Column) -> Column:
        after = F.get(F.col(book), i + 1)
        return after.isNull() | (after["side"] != entry["side"]) | (after["price"] != entry["price"])
    return F.filter(book, last)


def book_history(snaps: DataFrame, copies: bool = False) -> DataFrame:
    """One row per run of snapshots whose books hold the same quantity at the same side and price.

    Most levels of a deep book stay as they are from one snapshot to the
    next, so the history is much smaller than the snapshots, and ``book_at``
    restores any of them from it.  Entries without a numeric price and
    quantity are left out; of several at one price, the last listed counts.
    """
    s = numbered(large_entries(snaps.where(F.col("symbol").isNotNull()), _book=F.array_sort(F.concat(
        _entries("bids", "bid"), _entries("asks", "ask")))).drop("_large"), copies)
    # A snapshot's entries are compared within its row, so they are shuffled only once, to find the runs.
    members = (s.select("symbol", "_idx", F.struct(*SNAPSHOT_ORDER, "_idx").alias("_pos"),
                        F.inline(_last_listed("_book"))).drop("place").withColumn("qty", F.col("quantity")))
    runs = runs_of(members, ["symbol", "side", "price", "quantity"])
    following = s.select("symbol", (F.col("_idx") - 1).alias("last_idx"), F.col("timestamp").alias("valid_to"))
    return runs.join(following, ["symbol", "last_idx"], "left").select(
        "symbol", "side", "price", "first_partition", "first_offset", "quantity",
        F.col("first_seen").alias("valid_from"), "valid_to", "snapshots")


def book_at(history: DataFrame, symbol: str, time) -> DataFrame:
    """A pair's book as of its last snapshot at or before ``time``, from the history alone."""
    at = F.lit(time).cast("timestamp")
    return history.where((F.col("symbol") == symbol) & (F.col("valid_from") <= at)
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select("side", "price", "quantity")


def fading_depth(snaps: DataFrame, half_life_seconds: float = 60.0, copies: bool = False) -> DataFrame:
    """Weighted mean of a pair's bid and ask depth up to each snapshot, older ones counting less.

    A snapshot's weight halves every ``half_life_seconds``.  Time is divided
    into periods, within which weights are taken relative to the start, so
    they can simply be summed.  Sums are formed in bounded blocks of
    snapshots, and one row per block and period carries them onward.
    """
    depth = lambda side: F.aggregate(
        F.transform(F.col(side), lambda e: to_float32(F.get(e, F.lit(1))).cast("double")), F.lit(0.0),
        lambda total, q: total + F.when(F.abs(q) < float("inf"), q).otherwise(0.0))
    rows = large_entries(snaps.where(F.col("symbol").isNotNull()), bids_q=depth("bids"), asks_q=depth("asks"))
    rows = in_blocks(drop_copies(rows.drop("_large"), copies), ["symbol"], SNAPSHOT_ORDER)
    # Whole numbers, as times in microseconds leave a double too few digits for the weight.
    span = round(half_life_seconds * 1e6 * PERIOD_HALF_LIVES)
    age = F.pmod(F.unix_micros("timestamp"), F.lit(span))
    period = F.expr(f"(unix_micros(timestamp) - pmod(unix_micros(timestamp), {span})) div {span}")
    weight = F.pow(F.lit(2.0), age / F.lit(half_life_seconds * 1e6))
    rows = (rows.withColumn("_period", period).withColumn("_w", weight)
            .withColumn("_b", F.col("_w") * F.col("bids_q")).withColumn("_a", F.col("_w") * F.col("asks_q")))

    parts, sums = ["symbol", "_period", "_block"], ["_w", "_b", "_a"]
    blocks = rows.groupBy(*parts).agg(*[F.sum(c).alias(c) for c in sums])
    earlier = Window.partitionBy("symbol", "_period").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    periods = blocks.groupBy("symbol", (F.col("_period") + 1).alias("_period")).agg(
        *[(F.sum(c) * 2.0 ** -PERIOD_HALF_LIVES).alias(f"_old{c}") for c in sums])
    before = (blocks.select(*parts, *[F.coalesce(F.sum(c).over(earlier), F.lit(0.0)).alias(f"_sum{c}") for c in sums])
              .join(periods, ["symbol", "_period"], "left")
              .select(*parts, *[(F.col(f"_sum{c}") + F.coalesce(f"_old{c}", F.lit(0.0))).alias(f"_before{c}") for c in sums]))
    within = Window.partitionBy(*parts).orderBy(*SNAPSHOT_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.sum(c).over(within) + F.col(f"_before{c}")
    return rows.join(before, parts).select(
        "topic", "partition", "offset", "symbol", "timestamp",
        (total("_b") / total("_w")).alias("bids_q"), (total("_a") / total("_w")).alias("asks_q"))
