"""Windowed depth totals, weighted prices and other per-group summaries.

Every aggregate here is a built-in Spark aggregate with a partial phase,
so each task sends one row per group it saw; a window that holds every
row of a busy minute costs one row per task in the shuffle, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthflow.functions.columns import flat_window
from depthflow.operators.alerts import LARGE_ORDER_THRESHOLD
from depthflow.operators.book import with_message
from depthflow.schemas import TICKER

ONE_MINUTE = "1 minute"


def time_window(size: str = ONE_MINUTE, slide: str | None = None,
                time_col: str = "timestamp") -> Column:
    """Epoch-aligned [start, end) windows; sliding when ``slide`` differs from size."""
    if slide is None or slide == size:
        return F.window(time_col, size).alias("window")
    return F.window(time_col, size, slide).alias("window")


def _double(c: str) -> Column:
    return F.col(c).cast("double")


def depth_sums() -> list[Column]:
    """Sums of non-null bid and ask quantities in double; all-null gives null."""
    return [F.sum(_double("bids_q")).alias("sum_bids_q"),
            F.sum(_double("asks_q")).alias("sum_asks_q")]


def depth_totals(levels: DataFrame, size: str = ONE_MINUTE, slide: str | None = None,
                 by: Sequence[str] = (), watermark: str | None = None,
                 nested: bool = False) -> DataFrame:
    """Total bid and ask quantity per time window and optional keys.

    Empty windows give no row.  With ``watermark`` the event-time delay is
    set on the level rows, so a stream emits a window once, when the
    watermark passes its end.  ``nested`` keeps the ``window`` struct (the
    shape the window store holds); otherwise the bounds are flat columns.
    """
    if watermark:
        levels = levels.withWatermark("timestamp", watermark)
    totals = levels.groupBy(time_window(size, slide), *by).agg(*depth_sums())
    if nested:
        return totals.select("window", *by, "sum_bids_q", "sum_asks_q")
    return totals.select(*flat_window(), *by, "sum_bids_q", "sum_asks_q")


def depth_by_level(levels: DataFrame, size: str = ONE_MINUTE,
                   by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Depth profile: totals and level-row count per window, keys and book position."""
    totals = levels.groupBy(time_window(size), *by, "level").agg(
        F.count(F.lit(1)).alias("n_rows"), *depth_sums())
    return totals.select(*flat_window(), *by, "level", "n_rows", "sum_bids_q", "sum_asks_q")


def combine(column: str | Column, seed: float = 0.0) -> Column:
    """Sum of a double column plus ``seed`` added once per group.

    A group of nulls gives ``seed``; the seed does not depend on how many
    partial results the engine merged.
    """
    c = F.col(column) if isinstance(column, str) else column
    return F.lit(float(seed)) + F.coalesce(F.sum(c.cast("double")), F.lit(0.0))


def combined_sum(levels: DataFrame, column: str = "bids_q", by: Sequence[str] = ("symbol",),
                 seed: float = 1.0) -> DataFrame:
    """``combine`` of one column per group of ``by``."""
    return levels.groupBy(*by).agg(combine(column, seed).alias("combined"))


def _vwap(p: str, q: str) -> Column:
    both = F.col(p).isNotNull() & F.col(q).isNotNull()
    notional = F.sum(F.when(both, _double(p) * _double(q)))
    quantity = F.sum(F.when(both, _double(q)))
    return F.try_divide(notional, quantity)


def vwap(levels: DataFrame, size: str = ONE_MINUTE, slide: str | None = None,
         by: Sequence[str] = ("symbol",), watermark: str | None = None) -> DataFrame:
    """Volume-weighted price per side: sum(price x quantity) / sum(quantity).

    Only rows with both price and quantity count, each widened to double
    before multiplying.  Null when there is no such row or the quantities
    sum to zero.  Prices of different pairs are never mixed by default.
    """
    if watermark:
        levels = levels.withWatermark("timestamp", watermark)
    out = levels.groupBy(time_window(size, slide), *by).agg(
        _vwap("bids_p", "bids_q").alias("bids_vwap"),
        _vwap("asks_p", "asks_q").alias("asks_vwap"))
    return out.select(*flat_window(), *by, "bids_vwap", "asks_vwap")


def windowed_combined(levels: DataFrame, size: str = ONE_MINUTE, column: str = "bids_q",
                      by: Sequence[str] = ("symbol",), seed: float = 1.0,
                      watermark: str | None = None) -> DataFrame:
    """``combine`` per time window and keys; usable in a streaming aggregate."""
    if watermark:
        levels = levels.withWatermark("timestamp", watermark)
    out = levels.groupBy(time_window(size), *by).agg(combine(column, seed).alias("combined"))
    return out.select(*flat_window(), *by, "combined")


def alert_counts(alerts: DataFrame, size: str = ONE_MINUTE,
                 by: Sequence[str] = ("symbol", "status")) -> DataFrame:
    """Number of alerts per time window and keys."""
    out = alerts.groupBy(time_window(size), *by).agg(F.count(F.lit(1)).alias("alerts"))
    return out.select(*flat_window(), *by, "alerts")


def side_quantities(levels: DataFrame, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """One row per level side: keys, ``side`` ('bid' or 'ask') and its quantity."""
    sides = F.array(
        F.struct(F.lit("bid").alias("side"), _double("bids_q").alias("qty")),
        F.struct(F.lit("ask").alias("side"), _double("asks_q").alias("qty")))
    return levels.select(*by, F.inline(sides))


def quantity_percentiles(levels: DataFrame, by: Sequence[str] = ("symbol",),
                         percentages: Sequence[float] = (0.5, 0.9, 0.99),
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of non-null, non-NaN quantities per keys and side.

    ``percentile_approx`` keeps a bounded sketch per group and task (rank
    error about n / accuracy), so a hot symbol adds no memory pressure.
    """
    q = side_quantities(levels, by).where(F.col("qty").isNotNull() & ~F.isnan("qty"))
    pct = F.percentile_approx("qty", list(percentages), accuracy)
    out = q.groupBy(*by, "side").agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
    names = [f"p{int(round(p * 100))}" for p in percentages]
    return out.select(*by, "side", "n", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def distinct_updates(levels: DataFrame, size: str = ONE_MINUTE,
                     by: Sequence[str] = ("symbol",), rsd: float = 0.02) -> DataFrame:
    """Level rows and approximate distinct update ids per window and keys (HyperLogLog++).

    ``rsd`` 0.02 keeps 2^12 registers (about 3 KB) per group and task, a
    quarter of 0.01's, while 5% stays 2.5 standard errors away; small
    groups are counted almost exactly either way.
    """
    out = levels.groupBy(time_window(size), *by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("lastUpdateId", rsd).alias("updates"))
    return out.select(*flat_window(), *by, "n_rows", "updates")


def depth_imbalance(levels: DataFrame, top_levels: int = 10, size: str = ONE_MINUTE,
                    by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Order-book imbalance near the touch per window and keys.

    Over the first ``top_levels`` book positions, bid and ask depth are the
    sums of non-null quantities (null when all are null) and
    imbalance = (bid - ask) / (bid + ask), a missing side counting as 0;
    null when both are 0 or missing.
    """
    near = levels.where(F.col("level") < top_levels)
    out = near.groupBy(time_window(size), *by).agg(
        F.sum(_double("bids_q")).alias("bid_depth"), F.sum(_double("asks_q")).alias("ask_depth"))
    b, a = F.coalesce("bid_depth", F.lit(0.0)), F.coalesce("ask_depth", F.lit(0.0))
    return out.select(*flat_window(), *by, "bid_depth", "ask_depth",
                      F.try_divide(b - a, b + a).alias("imbalance"))


def spread_profile(tops: DataFrame, size: str = ONE_MINUTE,
                   by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Liquidity at the touch per window and keys, from ``top_of_book`` rows.

    snapshots counts the records; avg_spread, max_spread and avg_mid skip
    nulls; close_mid is the mid of the last record in (timestamp,
    partition, offset) order.
    """
    order = F.struct("timestamp", "partition", "offset")
    out = tops.groupBy(time_window(size), *by).agg(
        F.count(F.lit(1)).alias("snapshots"), F.avg("spread").alias("avg_spread"),
        F.max("spread").alias("max_spread"), F.avg("mid").alias("avg_mid"),
        F.max_by("mid", order).alias("close_mid"))
    return out.select(*flat_window(), *by, "snapshots", "avg_spread", "max_spread", "avg_mid",
                      "close_mid")


def crossed_books(tops: DataFrame, size: str = ONE_MINUTE,
                  by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Books whose best bid is at or above the best ask, per window and keys.

    Over ``top_of_book`` rows with two best prices that are not NaN: ``quoted`` counts
    them, ``crossed`` those with best_bid >= best_ask, and ``max_cross``
    is the largest best_bid - best_ask among the crossed (null when none).
    A crossed book is a stale or inconsistent snapshot, not a tradable price.
    """
    quoted = tops.where(~F.isnan("best_bid") & ~F.isnan("best_ask")).dropna(subset=["best_bid", "best_ask"])
    cross = F.col("best_bid").cast("double") - F.col("best_ask").cast("double")
    is_crossed = F.col("best_bid") >= F.col("best_ask")
    out = quoted.groupBy(time_window(size), *by).agg(
        F.count(F.lit(1)).alias("quoted"), F.count(F.when(is_crossed, 1)).alias("crossed"),
        F.max(F.when(is_crossed, cross)).alias("max_cross"))
    return out.select(*flat_window(), *by, "quoted", "crossed", "max_cross")


__all__ = ["crossed_books", "depth_imbalance", "spread_profile", "LARGE_ORDER_THRESHOLD", "alert_counts", "combine", "combined_sum", "depth_by_level",
           "depth_totals", "distinct_updates", "quantity_percentiles", "side_quantities",
           "time_window", "vwap", "windowed_combined"]


def ticker_bars(raw: DataFrame, size: str = ONE_MINUTE) -> DataFrame:
    """Open, high, low and closing price per window and pair from raw ticker messages.

    Prices are the last traded price, field ``c``, in order of time and then
    ``frame_id``.  Messages that are no complete ticker object, or whose ``c``
    is not text holding a finite decimal number, are left out.
    """
    text = F.try_variant_get("message.c", "$", "string")
    typed = with_message(raw, "value", TICKER).select(
        "timestamp", "symbol", "frame_id", F.col("message.e").alias("_event"),
        F.when(F.schema_of_variant("message.c") == "STRING",
               F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"),
                      text.try_cast("double"))).alias("_price"))
    prices = typed.where((F.col("_event") == "24hrTicker") & (F.abs("_price") < float("inf")))
    order = F.struct("timestamp", "frame_id")
    bars = prices.groupBy(time_window(size), "symbol").agg(
        F.min_by("_price", order).alias("open"), F.max("_price").alias("high"),
        F.min("_price").alias("low"), F.max_by("_price", order).alias("close"),
        F.count(F.lit(1)).alias("frames"))
    return bars.select(*flat_window(), "symbol", "open", "high", "low", "close", "frames")
