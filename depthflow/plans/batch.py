"""Batch queries over a data folder holding the captured tables.

Each function takes a session and the folder that holds ``topic_log``,
``feed_frames`` and ``feeds`` as Parquet, and returns a lazy DataFrame.
They are the backfill and reporting forms of the streaming jobs, over the
whole capture: no watermark and no cut-off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depthflow.operators import aggregates as agg
from depthflow.functions.columns import symbol_from_key
from depthflow.operators import (
    alerts, book, history, liquidity, prices, quality, rebuild, records, sequences,
)
from depthflow.schemas import BOOK_MESSAGE
from depthflow.sources.feeds import merge_feeds, read_feed
from depthflow.sources.topic import read_table


def topic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captured topic records of the data folder."""
    return read_table(spark, data_dir, "topic_log")


def level_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level rows of every record: one per book position, typed prices and quantities."""
    return book.levels(topic_log(spark, data_dir))


def distinct_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots of distinct records, keyed by (topic, partition, offset)."""
    recs = records.distinct_records(topic_log(spark, data_dir))
    return book.snapshots(book.decode(recs, keep=("topic",)), keep=("topic",))


def keyed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots of every record, capture copies included, with ``topic``.

    Operators given these drop copies themselves once each record is
    reduced to its small result.
    """
    return book.snapshots(book.decode(topic_log(spark, data_dir), keep=("topic",)),
                          keep=("topic",))


# -- parse path --------------------------------------------------------------

def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captured topic as the topic source delivers it, headers included, copies kept."""
    return topic_log(spark, data_dir)


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages: payload text, record time, pair symbol from the key, position."""
    return book.decode(topic_log(spark, data_dir))


def distinct_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per (topic, partition, offset): capture copies dropped, retries kept."""
    return records.distinct_records(topic_log(spark, data_dir))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed snapshots (update id, bids, asks) of every record; bad text gives nulls."""
    return book.snapshots(decode_records(spark, data_dir))


def level_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The i-th bid paired with the i-th ask of each snapshot, shorter side padded."""
    return book.level_pairs(snapshots(spark, data_dir))


def book_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level rows: prices and quantities of each paired level as 32-bit floats."""
    return level_rows(spark, data_dir)


# -- alerts ------------------------------------------------------------------

def large_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level rows with either quantity strictly above 100,000."""
    return alerts.large_levels(level_rows(spark, data_dir))


def side_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level rows labelled sell (large ask), else buy (large bid), else null."""
    return alerts.label_side(level_rows(spark, data_dir))


def large_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per large level with the seven alert columns, pairs mixed."""
    return alerts.large_orders(level_rows(spark, data_dir))


def symbol_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts with pair symbol, book position and record position kept."""
    return alerts.symbol_alerts(level_rows(spark, data_dir))


def alert_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts with a deterministic document id from symbol, time, update id and level."""
    return alerts.with_alert_ids(symbol_alerts(spark, data_dir))


# -- window aggregates -------------------------------------------------------

def tumbling_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid and ask depth per one-minute window over all level rows, pairs mixed."""
    return agg.depth_totals(level_rows(spark, data_dir))


def sliding_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid and ask depth per two-minute window sliding every minute, pairs mixed."""
    return agg.depth_totals(level_rows(spark, data_dir), "2 minutes", "1 minute")


def sliding_depth_by_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid and ask depth per sliding two-minute window and update id."""
    return agg.depth_totals(level_rows(spark, data_dir), "2 minutes", "1 minute",
                            by=["lastUpdateId"])


def depth_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid and ask depth per one-minute window and pair."""
    return agg.depth_totals(level_rows(spark, data_dir), by=["symbol"])


def depth_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth profile: level rows and depth per one-minute window, pair and book position."""
    return agg.depth_by_level(level_rows(spark, data_dir))


def combined_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair: 1.0 plus the sum of bid quantities, the seed added once per group."""
    return agg.combined_sum(level_rows(spark, data_dir), "bids_q", ["symbol"], seed=1.0)


def windowed_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted bid and ask price per one-minute window and pair."""
    return agg.vwap(level_rows(spark, data_dir))


def sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted bid and ask price per sliding two-minute window and pair."""
    return agg.vwap(level_rows(spark, data_dir), "2 minutes", "1 minute")


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per one-minute window, pair and side."""
    return agg.alert_counts(symbol_alerts(spark, data_dir))


def approx_quantity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile quantity per pair and side."""
    return agg.quantity_percentiles(level_rows(spark, data_dir))


def approx_distinct_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level rows and approximate distinct update ids per one-minute window and pair."""
    return agg.distinct_updates(level_rows(spark, data_dir))


# -- per-snapshot views ------------------------------------------------------

def top_of_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best bid and ask of every distinct record, with spread and mid price."""
    return book.top_of_book(keyed_snapshots(spark, data_dir), copies=True)


def levels_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per side and level rows yielded by every distinct record."""
    return book.levels_per_snapshot(keyed_snapshots(spark, data_dir), copies=True)


# -- feeds -------------------------------------------------------------------

def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames of enabled depth feeds as raw messages tagged with their pair."""
    return read_feed(read_table(spark, data_dir, "feed_frames"), "depth",
                     feeds=read_table(spark, data_dir, "feeds"))


def ticker_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames of enabled ticker feeds as raw messages, unparsed."""
    return read_feed(read_table(spark, data_dir, "feed_frames"), "ticker",
                     feeds=read_table(spark, data_dir, "feeds"))


def merged_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth and ticker raw messages in one table, every row kept."""
    return merge_feeds(feed_ingest(spark, data_dir), ticker_ingest(spark, data_dir))


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured text frames as keyed topic records with the capture time in a header."""
    return records.frames_to_records(read_table(spark, data_dir, "feed_frames"))


# -- data quality and sequences ------------------------------------------------

def verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records per UTC hour, pair and verdict."""
    raw = book.decode(topic_log(spark, data_dir), keep=("topic",))
    return quality.verdict_counts(quality.record_verdicts(raw, copies=True))


def bad_level_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book entries of distinct records that give no clean price and quantity, with a reason."""
    return quality.bad_level_entries(keyed_snapshots(spark, data_dir), copies=True)


def capture_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record time minus the capture time in the received_at header, per distinct record."""
    recs = topic_log(spark, data_dir).withColumn("symbol", symbol_from_key("key"))
    return quality.capture_latency(recs, copies=True)


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records more than a minute behind what their topic partition already delivered."""
    recs = topic_log(spark, data_dir).withColumn("symbol", symbol_from_key("key"))
    return sequences.late_records(recs, copies=True)


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages per feed: consecutive frames more than a minute apart."""
    return sequences.feed_gaps(read_table(spark, data_dir, "feed_frames"))


def large_order_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resting large orders: runs of consecutive snapshots with a large entry at one price."""
    return sequences.large_order_episodes(keyed_snapshots(spark, data_dir), copies=True)


# -- liquidity ---------------------------------------------------------------------

def depth_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid and ask depth over the first ten positions and their imbalance, per minute and pair."""
    return agg.depth_imbalance(level_rows(spark, data_dir))


def spread_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots, average and widest spread and mid prices per minute and pair."""
    return agg.spread_profile(top_of_book(spark, data_dir))


def crossed_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted and crossed books and the widest cross per minute and pair."""
    return agg.crossed_books(top_of_book(spark, data_dir))


def update_id_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots whose update id falls below that of the pair's previous snapshot."""
    return sequences.update_id_regressions(keyed_snapshots(spark, data_dir), copies=True)


def resting_order_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long resting large orders last, per pair, side and duration bucket."""
    return sequences.survival_profile(large_order_episodes(spark, data_dir))


def book_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots and unchanged resends per minute and pair."""
    return sequences.book_resends(keyed_snapshots(spark, data_dir), copies=True)


def level_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price levels that appear and vanish between consecutive snapshots, per minute and pair."""
    return sequences.level_churn(keyed_snapshots(spark, data_dir), copies=True)


def order_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each large resting order ended: open, shrunk, unseen, passed or pulled."""
    return sequences.order_exits(keyed_snapshots(spark, data_dir), copies=True)


def alert_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move of the mid price in the minute after each large resting order first appears."""
    return sequences.alert_price_moves(keyed_snapshots(spark, data_dir), copies=True)


def bluff_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large orders pulled after the price moved the way they push, and how far it came back."""
    return sequences.bluff_orders(keyed_snapshots(spark, data_dir), copies=True)


def price_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the one-minute price moves of every two pairs."""
    return prices.price_comovement(book.top_of_book(keyed_snapshots(spark, data_dir), copies=True))


def fading_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average bid and ask depth at every snapshot, in which a minute halves the weight of older ones."""
    return history.fading_depth(keyed_snapshots(spark, data_dir), copies=True)


def minute_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's full book at the end of every minute, from snapshots and depth events."""
    raw = book.decode(topic_log(spark, data_dir), keep=("topic",))
    return rebuild.minute_books(book.messages(raw, BOOK_MESSAGE, keep=("topic",)), copies=True)


# -- deep books ----------------------------------------------------------------------

def deep_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots of the capture of 1,000-level books, copies included."""
    deep = read_table(spark, data_dir, "deep_log")
    return book.snapshots(book.decode(deep, keep=("topic",)), keep=("topic",))


def fill_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average price of buying and selling 100,000 units at once, per deep snapshot."""
    return liquidity.fill_cost(deep_snapshots(spark, data_dir), copies=True)


def depth_near_mid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average quantity within 0.1, 0.5, 1 and 2 percent of the mid, per minute and pair."""
    return liquidity.depth_near_mid(deep_snapshots(spark, data_dir), copies=True)


def quote_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap between a coin's two books, each against its own quote currency."""
    return liquidity.quote_gap(book.top_of_book(deep_snapshots(spark, data_dir), copies=True))


# -- tickers -------------------------------------------------------------------------

def ticker_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low and closing price per minute and pair from ticker frames."""
    return agg.ticker_bars(ticker_ingest(spark, data_dir))
