"""Document stores for alerts and window totals, and the message-topic sink.

A store is a MongoDB collection when a connection URI is given, else a
Parquet folder (the same flat or nested documents, one row each).  Both
append per micro-batch; the folder sink commits through its metadata log,
so a retried batch never shows twice.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

MONGO_FORMAT = "mongodb"
WRITTEN_AT = "_written_at"

# Triggers: run on until stopped, or take what is there and end.
CADENCE = {"processingTime": "15 seconds"}
DRAIN = {"availableNow": True}


@dataclass(frozen=True)
class DocumentStore:
    """Where documents go: a MongoDB collection, or a folder when ``uri`` is None."""

    path: str | None = None
    uri: str | None = None
    database: str | None = None
    collection: str | None = None

    @property
    def is_database(self) -> bool:
        return self.uri is not None

    def options(self) -> dict[str, str]:
        if not self.is_database:
            return {"path": self.path}
        if not (self.database and self.collection):
            raise ValueError("a database store needs database and collection")
        return {"connection.uri": self.uri, "database": self.database,
                "collection": self.collection}

    @property
    def format(self) -> str:
        return MONGO_FORMAT if self.is_database else "parquet"


def write_documents(df: DataFrame, store: DocumentStore, checkpoint: str | None = None,
                    trigger: dict | None = None, query_name: str | None = None,
                    partition_by: tuple[str, ...] = ()) -> StreamingQuery | None:
    """Append one document per row; starts a query for a stream, writes for a batch.

    A stream needs its own ``checkpoint``.  It runs every 15 seconds until
    stopped, unless ``trigger`` gives other ``DataStreamWriter.trigger``
    keywords, such as ``DRAIN``.
    """
    if df.isStreaming:
        if not checkpoint:
            raise ValueError("a streaming write needs its own checkpoint folder")
        writer = (df.writeStream.format(store.format).outputMode("append")
                  .options(**store.options()).option("checkpointLocation", checkpoint))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if query_name:
            writer = writer.queryName(query_name)
        return writer.trigger(**(trigger or CADENCE)).start()
    writer = df.write.format(store.format).mode("append").options(**store.options())
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save()
    return None


def read_documents(spark: SparkSession, store: DocumentStore) -> DataFrame:
    """The store's documents as a table."""
    if store.is_database:
        return spark.read.format(MONGO_FORMAT).options(**store.options()).load()
    return spark.read.parquet(store.path)


def write_folder(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> str:
    """Write ``df`` to the new folder ``path``, partitioned by the given columns.

    Rows of one partition are brought together first, large partitions split
    over several tasks, so that the folder holds files of useful size rather
    than one per task and partition.  An existing folder is an error: a
    re-run goes to a folder of its own and never adds copies.
    """
    (df.hint("rebalance", *partition_by).write.mode("errorifexists")
     .partitionBy(*partition_by).parquet(path))
    return path


# -- upserts -------------------------------------------------------------------

def upsert_documents(df: DataFrame, store: DocumentStore, key: str = "_id") -> None:
    """Insert or replace documents by ``key``.

    In MongoDB this is a replace-with-upsert on the id.  A folder store
    appends the documents with the time of writing, and ``read_upserted``
    takes the newest per key, so the cost of a write does not depend on
    what the store already holds.
    """
    if store.is_database:
        (df.dropDuplicates([key]).write.format(MONGO_FORMAT).mode("append")
         .options(**store.options())
         .option("operationType", "replace").option("idFieldList", key)
         .option("upsertDocument", "true").save())
        return
    (df.withColumn(WRITTEN_AT, F.lit(time.time_ns())).write.mode("append")
     .parquet(store.path))


def read_upserted(spark: SparkSession, store: DocumentStore, key: str = "_id") -> DataFrame:
    """The current documents of an upserted store, one per ``key``."""
    if store.is_database:
        return read_documents(spark, store)
    written = spark.read.parquet(store.path)
    document = F.struct(*[c for c in written.columns if c != WRITTEN_AT])
    return (written.groupBy(key).agg(F.max_by(document, WRITTEN_AT).alias("_document"))
            .select("_document.*"))


def upsert_stream(df: DataFrame, store: DocumentStore, checkpoint: str, key: str = "_id",
                  trigger: dict | None = None) -> StreamingQuery:
    """Upsert every micro-batch of a stream by ``key``; replays change nothing."""
    def each(batch: DataFrame, _batch_id: int) -> None:
        upsert_documents(batch, store, key)
    return (df.writeStream.foreachBatch(each).outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(**(trigger or CADENCE)).start())


# -- message topic -----------------------------------------------------------

@dataclass(frozen=True)
class TopicSink:
    """A message topic; a folder of records stands in when ``servers`` is None."""

    topic: str
    servers: str | None = None
    path: str | None = None


def write_topic(records: DataFrame, sink: TopicSink, checkpoint: str | None = None,
                trigger: dict | None = None) -> StreamingQuery | None:
    """Publish keyed records (``key``, ``value``, ``headers``) to the topic.

    A folder that stands in for it also keeps their ``timestamp``, if they have one.
    """
    out = records.select("key", "value", "headers")
    if sink.servers:
        opts = {"kafka.bootstrap.servers": sink.servers, "topic": sink.topic}
        fmt = "kafka"
    else:
        opts = {"path": sink.path}
        fmt = "parquet"
        out = records.select("key", "value", "headers", *[c for c in records.columns if c == "timestamp"])
        out = out.withColumn("topic", F.lit(sink.topic))
    if records.isStreaming:
        if not checkpoint:
            raise ValueError("a streaming publish needs its own checkpoint folder")
        return (out.writeStream.format(fmt).options(**opts)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or CADENCE)).start())
    out.write.format(fmt).mode("append").options(**opts).save()
    return None
