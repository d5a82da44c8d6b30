"""Store jobs over a data folder: round trips, backfills, archives, upserts, quarantine.

Each function reads the captured tables of ``data_dir``, writes to fresh
folders below the session's checkpoint root, and returns what the store
holds afterwards.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depthflow.functions.columns import utc_date, utc_hour
from depthflow.operators import aggregates as agg
from depthflow.operators import alerts, book, forecast, history, prices, quality, records, summaries
from depthflow.plans import batch
from depthflow.plans.streams import THROTTLE_RECORDS, spool_stream
from depthflow.session import cut_lineage, work_dir
from depthflow.sinks.documents import (
    DocumentStore, read_documents, read_upserted, upsert_documents, write_documents, write_folder,
)
from depthflow.sources.topic import read_archive, read_table, spool_shares
from depthflow.streaming.batches import await_planned, start_batches, stop_before


def alert_sink_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    store = DocumentStore(path=f"{work_dir(spark, 'alert-sink')}/bigvolume")
    write_documents(batch.large_orders(spark, data_dir), store)
    return read_documents(spark, store)


def window_sink_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    store = DocumentStore(path=f"{work_dir(spark, 'window-sink')}/window")
    totals = agg.depth_totals(batch.level_rows(spark, data_dir), nested=True)
    write_documents(totals, store)
    return read_documents(spark, store)


def alert_backfill_job(records_df: DataFrame, out: str) -> str:
    """Alerts with symbol over a whole capture, partitioned by symbol."""
    return write_folder(alerts.symbol_alerts(book.levels(records_df)), out, ("symbol",))


def depth_backfill_job(records_df: DataFrame, out: str) -> str:
    """One-minute depth per symbol over a whole capture, partitioned by window date."""
    totals = agg.depth_totals(book.levels(records_df), by=["symbol"])
    return write_folder(totals.withColumn("window_date", utc_date("window_start")),
                         out, ("window_date",))


def book_history_job(snaps: DataFrame, out: str) -> str:
    """Level histories of a whole capture of deep books, partitioned by symbol."""
    return write_folder(history.book_history(snaps, copies=True), out, ("symbol",))


def capture_archive_job(records_df: DataFrame, out: str) -> str:
    """Distinct raw messages partitioned by symbol and UTC hour, for pruned scans."""
    raw = book.decode(records.distinct_records(records_df))
    return write_folder(raw.withColumn("hour", utc_hour("timestamp")), out, ("symbol", "hour"))


def alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    out = f"{work_dir(spark, 'alert-backfill')}/alerts"
    alert_backfill_job(batch.topic_log(spark, data_dir), out)
    cols = ["symbol", "timestamp", "lastUpdateId", "level", "status", "bids_p", "asks_p",
            "bids_q", "asks_q", "partition", "offset"]
    return spark.read.parquet(out).select(*cols)


def depth_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    out = f"{work_dir(spark, 'depth-backfill')}/depth"
    depth_backfill_job(batch.topic_log(spark, data_dir), out)
    return spark.read.parquet(out).select("window_start", "window_end", "symbol",
                                           "sum_bids_q", "sum_asks_q")


def book_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each level of the deep books held each quantity; ``history.book_at`` restores a book from it."""
    out = f"{work_dir(spark, 'book-history')}/history"
    book_history_job(batch.deep_snapshots(spark, data_dir), out)
    return spark.read.parquet(out).select("symbol", "side", "price", "first_partition", "first_offset", "quantity",
                                          "valid_from", "valid_to", "snapshots")


def quantity_summaries(spark: SparkSession, data_dir: str, periods: DataFrame | None = None) -> DataFrame:
    """Percentiles of level quantities per period, from stored summaries of every minute.

    A later capture appends its summaries to the same store.  ``periods`` has
    ``period_start`` and ``period_end``; without it, clock hours are answered.
    """
    store = DocumentStore(path=f"{work_dir(spark, 'quantity-summaries')}/minutes")
    write_documents(summaries.minute_summaries(batch.level_rows(spark, data_dir)), store)
    kept = read_documents(spark, store)
    return summaries.period_percentiles(kept, summaries.clock_hours(kept) if periods is None else periods)


def price_forecast_job(tops: DataFrame, out: str, split: int | None = None) -> DataFrame:
    """Train on the first ``split`` windows (default: three quarters of them) and forecast the others.

    Below ``out`` the job writes the model, the forecasts made with the model
    read back, and their errors beside those of forecasting no move.
    """
    spark = tops.sparkSession
    histories = cut_lineage(forecast.move_histories(prices.closing_mids(tops)))
    first, last = histories.agg(F.min("number"), F.max("number")).first()
    if first is None:
        first, last = 0, -1
    split = first + ((last - first + 1) * 3 // 4 if split is None else split)
    forecast.train(histories, split).save(f"{out}/model")
    model = LinearRegressionModel.load(f"{out}/model")
    forecast.forecast(histories, model, split).write.parquet(f"{out}/forecasts")
    forecasts = spark.read.parquet(f"{out}/forecasts")
    forecast.forecast_errors(forecasts).write.parquet(f"{out}/errors")
    return forecasts


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's forecast and actual price move in the next minute, over the last quarter of the capture."""
    tops = book.top_of_book(batch.keyed_snapshots(spark, data_dir), copies=True)
    return price_forecast_job(tops, work_dir(spark, "price-forecast"))


def capture_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    out = f"{work_dir(spark, 'capture-archive')}/archive"
    capture_archive_job(batch.topic_log(spark, data_dir), out)
    return read_archive(spark, out)


def alert_upsert(spark: SparkSession, data_dir: str,
                 per_batch: int = 10 * THROTTLE_RECORDS) -> DataFrame:
    """Alerts upserted by id: streams stopped and restarted, then a full re-run.

    Writers that run side by side append to folders of their own, which are read as one store.
    """
    root = work_dir(spark, "alert-upsert")
    shares = spool_shares(batch.topic_log(spark, data_dir), f"{root}/spool", per_batch)

    def start(i: int, files: str, at_batch: int | None) -> StreamingQuery:
        ided = alerts.with_alert_ids(alerts.symbol_alerts(book.levels(spool_stream(spark, files))))
        store = DocumentStore(path=f"{root}/bigvolume/{i}")
        return start_batches(ided, stop_before(lambda df, _batch_id: upsert_documents(df, store), at_batch),
                             f"{root}/checkpoint/{i}")

    for at_batch in (1, None):
        for query in [start(i, files, at_batch) for i, files in enumerate(shares)]:
            await_planned(query)
    upsert_documents(batch.alert_ids(spark, data_dir), DocumentStore(path=f"{root}/bigvolume/again"))
    return read_upserted(spark, DocumentStore(path=f"{root}/bigvolume/*"))


# -- validation with quarantine --------------------------------------------------

def route_verdicts(judged: DataFrame, out: str) -> str:
    """Write judged rows to ``out`` in two lanes: ``lane=ok`` goes onward,
    ``lane=quarantine`` holds every other row with its verdict."""
    lane = F.when(F.col("verdict") == "ok", F.lit("ok")).otherwise(F.lit("quarantine"))
    return write_folder(judged.withColumn("lane", lane), out, ("lane",))


def record_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate distinct topic records, route them, and read the verdicts back."""
    recs = records.distinct_records(batch.topic_log(spark, data_dir))
    raw = book.decode(recs, keep=("topic", "key", "headers", "timestampType"))
    judged = quality.with_verdict(raw, "value")
    out = f"{work_dir(spark, 'record-verdicts')}/records"
    route_verdicts(judged, out)
    return spark.read.parquet(out).select("topic", "partition", "offset", "symbol",
                                           "timestamp", "verdict")


def frame_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate captured frames, route them, and read the verdicts back."""
    frames = read_table(spark, data_dir, "feed_frames")
    judged = quality.with_frame_verdict(frames)
    out = f"{work_dir(spark, 'frame-verdicts')}/frames"
    route_verdicts(judged, out)
    return spark.read.parquet(out).select("frame_id", "feed", "symbol", "channel",
                                           "received_at", "verdict")
