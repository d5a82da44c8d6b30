"""Notices of large resting orders: one when an order appears, one when it has gone.

Snapshots reach a stream out of order, so they wait until the newest one is
later by a delay, and are then taken in order.  Every micro-batch is compared
as a whole, by the operators that find resting orders in a capture, so a
pair's snapshots are spread over all tasks however many arrive at once.
What waits and what rests is kept in folders beside the stream's checkpoint.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depthflow.operators import book
from depthflow.operators.alerts import LARGE_ORDER_THRESHOLD
from depthflow.operators.sequences import episodes_of, large_entries, numbered
from depthflow.sinks.documents import CADENCE, DocumentStore, write_documents
from depthflow.streaming.batches import start_batches

NOTICE_KEY = ["symbol", "side", "price", "first_partition", "first_offset", "notice"]
_RESTING = {"symbol": "string", "side": "string", "price": "float", "first_partition": "int", "first_offset": "long",
            "snapshots": "long", "max_qty": "float"}


def continued_orders(s: DataFrame, resting: DataFrame) -> DataFrame:
    """Large orders in numbered snapshots ``s``, joined to those that rested before them.

    ``appeared_at`` is null for an order that rested before, ``ended_at`` for
    one that still rests: its pair has no later snapshot in ``s``.
    """
    known = ["first_partition", "first_offset", "snapshots", "max_qty"]
    # An order goes on if the pair's next snapshot, number 1, holds it too.
    before = resting.select("symbol", "side", "price", F.lit(1).cast("long").alias("first_idx"),
                            F.struct(*known).alias("_before"))
    orders = episodes_of(s).join(before, ["symbol", "side", "price", "first_idx"], "full").select(
        "symbol", "side", "price",
        *[F.coalesce(f"_before.{c}", c).alias(c) for c in known[:2]],
        F.when(F.col("_before").isNull(), F.col("first_seen")).alias("appeared_at"), "first_max_qty",
        (F.coalesce("snapshots", F.lit(0)) + F.coalesce("_before.snapshots", F.lit(0))).alias("snapshots"),
        F.greatest("max_qty", "_before.max_qty").alias("max_qty"),
        F.coalesce("last_idx", F.lit(0)).alias("last_idx"))
    following = s.select("symbol", (F.col("_idx") - 1).alias("last_idx"), F.col("timestamp").alias("ended_at"))
    return orders.join(following, ["symbol", "last_idx"], "left").drop("last_idx")


def notices_of(orders: DataFrame) -> DataFrame:
    """``appeared`` and ``ended`` notices of the orders that ``continued_orders`` gives."""
    def notice(name: str, at: str, snapshots, most: str) -> DataFrame:
        return orders.where(F.col(at).isNotNull()).select(
            *NOTICE_KEY[:-1], F.lit(name).alias("notice"), F.col(at).alias("timestamp"),
            snapshots.cast("long").alias("snapshots"), F.col(most).alias("max_qty"))
    return notice("appeared", "appeared_at", F.lit(1), "first_max_qty").unionByName(
        notice("ended", "ended_at", F.col("snapshots"), "max_qty"))


class RestingOrders:
    """Per-batch function that follows resting orders and appends their notices to a store.

    Each micro-batch leaves a folder with the time up to which snapshots are
    taken, those that still wait, and the orders.  The next one goes on from
    it, also after a restart.  Of the folders written in one run, only the
    last two are kept.
    """

    def __init__(self, spark: SparkSession, store: DocumentStore, path: str, delay: str):
        self.spark, self.store, self.path, self.delay = spark, store, path, delay
        self.written: list[str] = []

    def _at(self, path: str):
        at = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return at.getFileSystem(self.spark._jsc.hadoopConfiguration()), at

    def _names(self, path: str) -> list[str]:
        files, at = self._at(path)
        return [f.getPath().getName() for f in files.listStatus(at)] if files.exists(at) else []

    def _latest(self, batch_id: int) -> str | None:
        """Folder of the latest attempt at a micro-batch."""
        names = self._names(self.path)
        tries = [int(name.split("-")[1]) for name in names if name.startswith(f"{batch_id}-")]
        return f"{self.path}/{batch_id}-{max(tries)}" if tries else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        read = self.spark.read.parquet
        before, tried = self._latest(batch_id - 1), self._latest(batch_id) is not None
        if batch_id and not before:
            raise ValueError(f"no resting orders of micro-batch {batch_id - 1} below {self.path}; "
                             "start with a new checkpoint and store")
        folder = f"{self.path}/{batch_id}-{time.time_ns()}"
        self.written.append(folder)
        batch.write.parquet(f"{folder}/arrived")
        snaps = read(f"{folder}/arrived")
        passed = read(f"{before}/until").first()["until"] if before else -(1 << 63)
        newest = F.unix_millis(F.max("timestamp") - F.expr(f"INTERVAL {self.delay}"))
        snaps.agg(F.greatest(newest, F.lit(passed)).alias("until")).write.parquet(f"{folder}/until")
        until = read(f"{folder}/until").first()["until"]

        # Snapshots up to the time already passed come too late, or are copies of what was taken.
        millis = F.unix_millis("timestamp")
        snaps = snaps.where(millis > passed)
        resting = self.spark.range(0).select(*[F.lit(None).cast(kind).alias(c) for c, kind in _RESTING.items()])
        if before:
            snaps = snaps.unionByName(read(f"{before}/waiting"))
            resting = read(f"{before}/orders").where("ended_at IS NULL").select(resting.columns)
        book.drop_copies(snaps.where(millis > until)).write.parquet(f"{folder}/waiting")
        # Records without a pair only move the time.
        taken = numbered(snaps.where((millis <= until) & F.col("symbol").isNotNull()), True, f"{folder}/taken")
        continued_orders(taken, resting).write.parquet(f"{folder}/orders")
        self._append(notices_of(read(f"{folder}/orders")), tried)
        while len(self.written) > 2:
            files, at = self._at(self.written.pop(0))
            files.delete(at, True)

    def _append(self, found: DataFrame, tried: bool) -> None:
        if tried and not self.store.is_database and self._names(self.store.path):
            # An earlier attempt at this micro-batch may have appended some or all of its notices.
            stored = self.spark.read.schema(found.schema).parquet(self.store.path)
            found = found.join(stored, NOTICE_KEY, "left_anti")
        write_documents(found, self.store)


def run_notices(source: DataFrame, store: DocumentStore, checkpoint: str,
                threshold: float = LARGE_ORDER_THRESHOLD, delay: str = "1 minute",
                trigger: dict | None = None) -> StreamingQuery:
    """Append notices from a stream of topic records to ``store``; orders that rest survive a restart.

    An order is a run of a pair's snapshots that hold a quantity above
    ``threshold`` at one side and price.  ``appeared`` comes with its first
    snapshot, ``ended`` with the first one that lacks it; ``snapshots`` and
    ``max_qty`` cover the order so far.  A snapshot is taken once the newest
    one is later by ``delay``.
    """
    snaps = book.snapshots(book.decode(source, ["topic"]), ["topic"])
    orders = RestingOrders(source.sparkSession, store, f"{checkpoint}/orders", delay)
    return start_batches(large_entries(snaps, threshold), orders, checkpoint, trigger or CADENCE)
