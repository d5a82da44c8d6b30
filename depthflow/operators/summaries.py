"""Small mergeable summaries of level quantities, one per minute, pair and side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthflow.functions.columns import flat_window
from depthflow.operators.aggregates import side_quantities

# Rank errors are about 1.3 / SKETCH_SIZE ** 0.9: half a percent.
SKETCH_SIZE = 500


def minute_summaries(levels: DataFrame, size: str = "1 minute") -> DataFrame:
    """Number and KLL sketch of the quantities per window, symbol and side; nulls and NaN are left out."""
    sides = side_quantities(levels, ("symbol", "timestamp")).where(F.col("qty").isNotNull() & ~F.isnan("qty"))
    summed = sides.groupBy(F.window("timestamp", size).alias("window"), "symbol", "side").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("qty", F.lit(SKETCH_SIZE)).alias("sketch"))
    return summed.select(*flat_window(), "symbol", "side", "n", "sketch")


def clock_hours(summaries: DataFrame) -> DataFrame:
    """The hours that hold a summary, as periods."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("window_start") / 3600) * 3600)
    return (summaries.select(hour.alias("period_start")).distinct()
            .withColumn("period_end", F.col("period_start") + F.expr("INTERVAL 1 HOUR")))


def period_percentiles(summaries: DataFrame, periods: DataFrame, percentages: Sequence[float] = (0.5, 0.9, 0.99),
                       size: str = "1 minute") -> DataFrame:
    """Exact number and approximate percentiles of the quantities of each period, from summaries alone.

    ``periods`` has ``period_start`` and ``period_end``, on whole windows;
    periods may overlap.  Each is matched with its windows by their start.
    """
    step = F.expr(f"INTERVAL {size}")
    windows = periods.distinct().where("period_start < period_end").withColumn(
        "window_start", F.explode(F.sequence("period_start", F.col("period_end") - step, step)))
    merged = summaries.join(windows, "window_start").groupBy("period_start", "period_end", "symbol", "side").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("_sketch"))
    return merged.select("period_start", "period_end", "symbol", "side", "n", *[
        F.kll_sketch_get_quantile_double("_sketch", F.lit(p)).alias(f"p{round(p * 100)}") for p in percentages])
