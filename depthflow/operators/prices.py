"""Mid prices per time window, and how the moves of different pairs go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def closing_mids(tops: DataFrame, size: str = "1 minute") -> DataFrame:
    """Each pair's closing mid and move in every window from its first to the last of all.

    Input: ``top_of_book`` rows; those without a symbol or with a mid that is
    not a number above 0 are left out.  A window without a row takes over the
    mid of the one before.  ``move`` is the change from there as a share of
    it, null in a pair's first window.
    """
    rows = tops.where(F.col("symbol").isNotNull() & (F.col("mid") > 0) & (F.col("mid") < float("inf")))
    closes = (rows.groupBy("symbol", F.window("timestamp", size).alias("_w"))
              .agg(F.max_by("mid", F.struct("timestamp", "partition", "offset")).alias("mid")))
    last = closes.agg(F.max("_w.end")).first()[0]
    by_symbol = Window.partitionBy("symbol").orderBy("_w.start")
    until = F.coalesce(F.lead("_w.start").over(by_symbol), F.lit(last).cast("timestamp"))
    step = F.expr(f"INTERVAL {size}")
    held = closes.select("symbol", "mid", F.lag("mid").over(by_symbol).alias("_before"),
                         F.col("_w.start").alias("_start"), until.alias("_until"))
    return (held.withColumn("window_start", F.explode(F.sequence("_start", F.col("_until") - step, step)))
            .select("window_start", (F.col("window_start") + step).alias("window_end"), "symbol", "mid",
                    F.when(F.col("window_start") > F.col("_start"), 0.0)
                    .otherwise(F.col("mid") / F.col("_before") - 1).alias("move")))


def price_comovement(tops: DataFrame, size: str = "1 minute") -> DataFrame:
    """Correlation of the moves of every two pairs over the windows in which both have one.

    ``minutes`` counts these windows.  The correlation is null if there are
    fewer than two, or if one pair's moves in them are all equal.
    """
    moves = closing_mids(tops, size).select("window_start", "symbol", "move")
    a, b = (moves.select("window_start", F.col("symbol").alias(f"symbol_{x}"), F.col("move").alias(f"_{x}"))
            for x in "ab")
    both = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    varied = lambda c: F.min(F.when(both, F.col(c))) < F.max(F.when(both, F.col(c)))
    # All pairs have a closing mid in the last window, so every two of them meet.
    return (a.join(b, "window_start").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b")
            .agg(F.count_if(both).alias("minutes"), F.when(varied("_a") & varied("_b"), F.corr("_a", "_b"))
                 .alias("correlation")))
