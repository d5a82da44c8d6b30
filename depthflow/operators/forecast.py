"""Forecasts of each pair's next price move, learned from the earlier part of a capture."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Moves beyond this share of the price come from faulty quotes, and would outweigh all others.
LARGEST_MOVE = 0.1
# A forecast rests on the moves of this many windows.
LAGS = 10


def move_histories(mids: DataFrame, size: str = "1 minute") -> DataFrame:
    """Each window of ``prices.closing_mids`` with the moves that lead up to it and the one that follows.

    Adds ``number``, which rises by one from window to window, and
    ``features``, the last ``LAGS`` moves up to this window's, newest first.
    Moves before a pair's first count as 0.  ``actual`` is the move of the
    next window, null in the last.
    """
    by_symbol = Window.partitionBy("symbol").orderBy("window_start")
    length = F.unix_micros(F.lit(0).cast("timestamp") + F.expr(f"INTERVAL {size}"))
    bounded = F.greatest(F.least(F.coalesce("move", F.lit(0.0)), F.lit(LARGEST_MOVE)), F.lit(-LARGEST_MOVE))
    return (mids.withColumn("_move", bounded)
            .select("window_start", "window_end", "symbol",
                    F.floor(F.unix_micros("window_start") / length).alias("number"),
                    F.array(*[F.lag("_move", i, 0.0).over(by_symbol) for i in range(LAGS)]).alias("features"),
                    F.lead("move").over(by_symbol).alias("actual")))


def train(histories: DataFrame, split: int) -> LinearRegressionModel:
    """Fit one linear model for all pairs on moves that happened before window ``split``."""
    known = histories.where(F.col("number") < split - 1).select(
        "features", F.greatest(F.least("actual", F.lit(LARGEST_MOVE)), F.lit(-LARGEST_MOVE)).alias("actual"))
    # No move follows from no moves: this keeps the model defined where nothing else is known.
    still = histories.sparkSession.range(1).select(F.array_repeat(F.lit(0.0), LAGS), F.lit(0.0))
    regression = LinearRegression(labelCol="actual", predictionCol="forecast", fitIntercept=False,
                                  regParam=1e-6, solver="normal")
    return regression.fit(known.union(still).withColumn("features", array_to_vector("features")))


def forecast(histories: DataFrame, model: LinearRegressionModel, split: int) -> DataFrame:
    """The model's estimate and the actual next move, for every window from ``split`` to the last but one."""
    later = histories.where((F.col("number") >= split) & F.col("actual").isNotNull())
    return (model.transform(later.withColumn("features", array_to_vector("features")))
            .select("window_start", "window_end", "symbol", "forecast", "actual"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean squared error of the forecasts beside that of always forecasting no move."""
    return forecasts.agg(F.count("*").alias("forecasts"),
                         F.avg(F.pow(F.col("forecast") - F.col("actual"), 2)).alias("error"),
                         F.avg(F.pow("actual", F.lit(2))).alias("error_of_no_move"))
