"""What a book offers: cost of large trades, depth around the mid, gaps between two books."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthflow.functions.columns import flat_window, to_float32
from depthflow.operators.alerts import LARGE_ORDER_THRESHOLD
from depthflow.operators.book import drop_copies
from depthflow.operators.sequences import as_of

BANDS = (10, 50, 100, 200)


def _entries(side: str) -> Column:
    """Entries of one side as double price and quantity; null and NaN ones left out."""
    typed = F.transform(F.col(side), lambda e: F.struct(
        to_float32(F.get(e, F.lit(0))).cast("double").alias("price"),
        to_float32(F.get(e, F.lit(1))).cast("double").alias("qty")))
    number = lambda c: c.isNotNull() & ~F.isnan(c)
    return F.filter(typed, lambda e: number(e["price"]) & number(e["qty"]))


def _average_price(entries: Column, size: float) -> Column:
    """Price per unit of taking ``size`` units from the entries in turn; null if they hold less."""
    def take(state: Column, entry: Column) -> Column:
        taken = F.least(state["open"], entry["qty"])
        return F.struct((state["open"] - taken).alias("open"),
                        (state["paid"] + taken * entry["price"]).alias("paid"))
    start = F.struct(F.lit(float(size)).alias("open"), F.lit(0.0).alias("paid"))
    return F.aggregate(entries, start, take,
                       lambda state: F.when(state["open"] == 0, state["paid"] / F.lit(float(size))))


def fill_cost(snaps: DataFrame, size: float = LARGE_ORDER_THRESHOLD, copies: bool = False) -> DataFrame:
    """Average price of buying and of selling ``size`` units at once, per snapshot.

    Buying uses up the asks from the lowest price upwards, selling the bids
    from the highest downwards, the last entry in part.  A side that holds
    less than ``size`` gives null.  Input: snapshots with ``topic``.
    """
    by_price = lambda side: F.array_sort(F.filter(_entries(side), lambda e: e["qty"] > 0))
    costs = snaps.where(F.col("bids").isNotNull() & F.col("asks").isNotNull()
                        & (F.greatest(F.size("bids"), F.size("asks")) > 0)).select(
        "topic", "partition", "offset", "symbol", "timestamp",
        _average_price(by_price("asks"), size).alias("buy_price"),
        _average_price(F.reverse(by_price("bids")), size).alias("sell_price"))
    round_trip = F.when(F.col("sell_price") != 0, F.col("buy_price") / F.col("sell_price") - 1)
    return drop_copies(costs, copies).withColumn("round_trip", round_trip)


def depth_near_mid(snaps: DataFrame, bands: Sequence[int] = BANDS, size: str = "1 minute",
                   copies: bool = False) -> DataFrame:
    """Average quantity within each band around the mid price, per window and pair.

    ``bands`` are in basis points of the mid.  Snapshots without a mid above
    0 are left out; one with nothing in a band adds 0 to its average.
    Input: snapshots with ``topic``.
    """
    best = lambda side: to_float32(F.get(F.get(side, F.lit(0)), F.lit(0))).cast("double")
    priced = snaps.withColumn("_mid", (best("bids") + best("asks")) / 2).where(
        F.col("_mid").isNotNull() & ~F.isnan("_mid") & (F.col("_mid") > 0))

    def within(side: str) -> Column:
        def add(sums: Column, entry: Column) -> Column:
            away = F.abs(entry["price"] - F.col("_mid"))
            return F.struct(*[
                (sums[f"b{band}"] + F.when(away <= F.col("_mid") * F.lit(band / 10000.0), entry["qty"])
                 .otherwise(0.0)).alias(f"b{band}") for band in bands])
        return F.aggregate(_entries(side), F.struct(*[F.lit(0.0).alias(f"b{band}") for band in bands]), add)

    sums = drop_copies(priced.select("topic", "partition", "offset", "symbol", "timestamp",
                                     within("bids").alias("_bids"), within("asks").alias("_asks")), copies)
    totals = sums.groupBy(F.window("timestamp", size).alias("window"), "symbol").agg(
        F.count(F.lit(1)).alias("snapshots"),
        *[F.sum(f"_{side}.b{band}").alias(f"{side}{band}") for side in ("bids", "asks") for band in bands])
    per_band = F.array(*[F.struct(F.lit(band).alias("band_bp"),
                                  (F.col(f"bids{band}") / F.col("snapshots")).alias("bids_q"),
                                  (F.col(f"asks{band}") / F.col("snapshots")).alias("asks_q"))
                         for band in bands])
    return (totals.select(*flat_window(), "symbol", "snapshots", F.inline(per_band))
            .select("window_start", "window_end", "symbol", "band_bp", "snapshots", "bids_q", "asks_q"))


def quote_gap(tops: DataFrame, quote: str = "USDQ", other: str = "USDV",
              max_age: str = "1 minute") -> DataFrame:
    """Price gap between the two books of one coin, each against its own quote currency.

    Every snapshot against ``quote`` is matched with the coin's newest one
    against ``other`` that is at most ``max_age`` older.  ``edge`` is above 0
    when one book bids more than the other asks.  Input: ``top_of_book`` rows.
    """
    double = lambda c: F.col(c).cast("double")
    books = tops.where(F.col("mid").isNotNull() & ~F.isnan("mid")
                       & F.col("symbol").rlike(f"^.+({quote}|{other})$")).select(
        "topic", "partition", "offset", "timestamp", F.col("timestamp").alias("at"), "mid",
        F.expr(f"left(symbol, length(symbol) - {len(quote)})").alias("coin"),
        F.col("symbol").endswith(quote).alias("_own"),
        double("best_bid").alias("bid"), double("best_ask").alias("ask"))
    partners = books.where(~F.col("_own")).select(
        "coin", "at", F.struct("partition", "offset").alias("tie"),
        F.struct("timestamp", "mid", "bid", "ask").alias("quote"))
    matched = as_of(books.where("_own"), partners, "coin", "_newest").withColumn(
        "_other", F.when(F.col("_newest.timestamp") + F.expr(f"INTERVAL {max_age}") >= F.col("timestamp"),
                         F.col("_newest")))
    gap = F.when(F.col("_other.mid") != 0, F.col("mid") / F.col("_other.mid") - 1)
    edge = F.when(F.col("_other").isNotNull(), F.greatest(F.col("bid") - F.col("_other.ask"),
                                                         F.col("_other.bid") - F.col("ask")))
    return matched.select("topic", "partition", "offset", "coin", "timestamp",
                          F.col("_other.timestamp").alias("other_timestamp"),
                          gap.alias("gap"), edge.alias("edge"))
