"""Full order books rebuilt from snapshots and the incremental events between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthflow.functions.columns import flat_window, to_float32
from depthflow.operators.book import drop_copies
from depthflow.operators.sequences import SNAPSHOT_ORDER, in_blocks, last_known, sequence_numbers


def _entries(field: str, side: str) -> Column:
    typed = F.transform(F.col(field), lambda e: F.struct(
        F.lit(side).alias("side"), to_float32(F.get(e, F.lit(0))).alias("price"),
        to_float32(F.get(e, F.lit(1))).alias("quantity")))
    number = lambda c: c.isNotNull() & ~F.isnan(c)
    clean = F.filter(typed, lambda e: number(e["price"]) & number(e["quantity"]))
    return F.coalesce(clean, F.array().cast("array<struct<side:string,price:float,quantity:float>>"))


def minute_books(messages: DataFrame, size: str = "1 minute", copies: bool = False) -> DataFrame:
    """Each pair's book after the last message of every window that holds one.

    A snapshot replaces the book; an event sets the quantities at its prices.
    Each price's last quantity in a window is found first; it then holds in
    all later windows until the next change or snapshot, so a message is
    unpacked once however long its pair goes without a snapshot.  Events
    before a pair's first snapshot are ignored.  Input: ``book.messages`` typed as ``BOOK_MESSAGE``,
    with ``topic``.
    """
    m = F.col("message")
    is_snapshot = F.coalesce(m["bids"].isNotNull() & m["asks"].isNotNull()
                             & (F.greatest(F.size(m["bids"]), F.size(m["asks"])) > 0), F.lit(False))
    is_event = F.coalesce(m["e"] == "depthUpdate", F.lit(False))
    changes = F.when(is_snapshot, F.concat(_entries("message.bids", "bid"), _entries("message.asks", "ask"))
                     ).otherwise(F.concat(_entries("message.b", "bid"), _entries("message.a", "ask")))
    s = drop_copies(messages.where(F.col("symbol").isNotNull() & (is_snapshot | is_event)).select(
        "topic", "symbol", *SNAPSHOT_ORDER, is_snapshot.alias("_whole"), changes.alias("_changes")), copies)
    s = in_blocks(s, ["symbol"], SNAPSHOT_ORDER)
    s = sequence_numbers(s, ["symbol"], SNAPSHOT_ORDER, F.col("_block"), "_idx")
    s = s.withColumn("_own", F.when(F.col("_whole"), F.col("_idx")))
    s = last_known(s, ["symbol"], SNAPSHOT_ORDER, F.col("_block"), "_own", "_base")
    ends = (s.groupBy("symbol", F.window("timestamp", size).alias("window"))
            .agg(F.max("_base").alias("_base")).where(F.col("_base").isNotNull())
            .withColumn("_nth", F.row_number().over(Window.partitionBy("symbol", "_base").orderBy("window"))))
    lasting = ends.groupBy("symbol", "_base").agg(F.max("_nth").alias("_last"))
    # Messages that a snapshot of the same window replaces are in no book.
    changed = (s.withColumn("window", F.window("timestamp", size)).join(ends, ["symbol", "_base", "window"])
               .select("symbol", "_base", "_nth", "_idx", F.posexplode("_changes").alias("_place", "_entry"))
               .groupBy("symbol", "_base", "_entry.side", "_entry.price", "_nth")
               .agg(F.max_by("_entry.quantity", F.struct("_idx", "_place")).alias("quantity")))
    later = F.lead("_nth").over(Window.partitionBy("symbol", "_base", "side", "price").orderBy("_nth"))
    until = F.coalesce(F.col("_later") - 1, F.col("_last"))
    books = (changed.withColumn("_later", later).where(F.col("quantity") > 0)
             .join(lasting, ["symbol", "_base"])
             .withColumn("_nth", F.explode(F.sequence("_nth", until)))
             .join(ends, ["symbol", "_base", "_nth"]))
    return books.select(*flat_window(), "symbol", "side", "price", "quantity")
