"""A per-batch folder store, and stopping a stream at a batch boundary.

A stream that ends just before a given batch is written has that batch
logged in its checkpoint but not committed, so a restart on the same
checkpoint runs it again.  This is how the restart jobs stop "after a
committed micro-batch" deterministically, including before the no-data
batch in which a stateful query writes the windows its watermark closed.
"""

from __future__ import annotations

import time

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from depthflow.sinks.documents import DRAIN

STOP_MARK = "planned stop before batch"


class PlannedStop(RuntimeError):
    """Raised by a sink to end its query before writing a batch."""


def stop_before(write, batch: int | None):
    """Wrap a per-batch function so the query ends just before ``batch``."""
    if batch is None:
        return write

    def guarded(df: DataFrame, batch_id: int) -> None:
        if batch_id >= batch:
            raise PlannedStop(f"{STOP_MARK} {batch_id}")
        write(df, batch_id)
    return guarded


class BatchFolder:
    """Folder store that shows every micro-batch once, however often it was tried."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{self.path}/batch_id={batch_id}/attempt={time.time_ns()}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Rows of the latest attempt at every batch."""
        rows = spark.read.parquet(self.path)
        latest = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
        return rows.join(latest, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")


def start_batches(df: DataFrame, sink, checkpoint: str, trigger: dict | None = None,
                  output_mode: str = "append") -> StreamingQuery:
    """Start ``df`` with a per-batch function sink (``foreachBatch``)."""
    return (df.writeStream.foreachBatch(sink).outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DRAIN)).start())


def await_planned(query: StreamingQuery) -> bool:
    """Wait for a query; True if it ended at a planned stop, re-raise other failures."""
    try:
        query.awaitTermination()
    except StreamingQueryException as err:
        if STOP_MARK in str(err):
            return True
        raise
    return False
