"""The message topic: live subscription and captured copies of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthflow.functions.columns import header_time
from depthflow.operators.sequences import in_blocks, sequence_numbers
from depthflow.schemas import TOPIC_RECORD


def topic_options(servers: str, topic: str, starting: str = "earliest",
                  max_per_trigger: int | None = None, min_partitions: int | None = None,
                  options: dict[str, str] | None = None) -> dict[str, str]:
    """Options of the topic source for one subscription, headers included."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": starting, "includeHeaders": "true"}
    if max_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return {**opts, **(options or {})}


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               max_per_trigger: int | None = None, min_partitions: int | None = None,
               options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to one topic as an unbounded table of records, headers included.

    ``starting="earliest"`` replays the retained backlog before live data;
    ``max_per_trigger`` caps the records read per micro-batch and
    ``min_partitions`` splits topic partitions over more tasks.
    """
    opts = topic_options(servers, topic, starting, max_per_trigger, min_partitions, options)
    return spark.readStream.format("kafka").options(**opts).load()


def read_capture(spark: SparkSession, path: str, stream: bool = False,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Captured topic records stored as Parquet, as a batch table or a stream.

    The layout is that of the topic source with headers.  A stream reads
    every file already present first (the backlog), then new files.
    """
    if not stream:
        return spark.read.parquet(path)
    reader = spark.readStream.schema(spark.read.parquet(path).schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern, the path may name a single file as well as a dataset folder.
    path = path.rstrip("/")
    return reader.load(f"{path[:-1]}[{path[-1]}]")


def read_table(spark: SparkSession, folder: str, name: str, stream: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """One Parquet table ``name`` of a data folder, batch or stream."""
    return read_capture(spark, f"{folder}/{name}.parquet", stream=stream,
                        max_files_per_trigger=max_files_per_trigger)


def spool(rows: DataFrame, path: str, rows_per_file: int, *partition_by: str) -> str:
    """Lay captured rows out as files of at most ``rows_per_file`` rows, in no set order.

    Streaming over the files one per micro-batch replays the capture under
    an intake limit of that many rows, the file-source counterpart of
    ``maxOffsetsPerTrigger``.
    """
    rows.write.option("maxRecordsPerFile", str(rows_per_file)).partitionBy(*partition_by).parquet(path)
    return path


def spool_shares(rows: DataFrame, path: str, rows_per_file: int, most: int = 8) -> list[str]:
    """Spool captured rows in up to ``most`` shares; returns the folder of each.

    Jobs without state can take the shares side by side, one file per
    micro-batch.  So what every micro-batch costs, however small it is, isn't
    spent one after the other.  A share has about four files or more, and a
    small capture stays in one piece.
    """
    shares = min(most, rows.count() // (4 * rows_per_file))
    if shares < 2:
        return [spool(rows, path, rows_per_file)]
    # Dealt in runs of a file's length, so there are no more files than in one spool.
    share = F.pmod(F.expr(f"monotonically_increasing_id() div {rows_per_file}"), F.lit(shares)).cast("int")
    spool(rows.withColumn("share", share), path, rows_per_file, "share")
    found = rows.sparkSession.read.parquet(path).select("share").distinct().sort("share").collect()
    return [f"{path}/share={row.share}" for row in found]


def with_portion(records: DataFrame, most: int) -> DataFrame:
    """Add ``portion``, numbered from 0 in arrival order, so that none has more than ``most`` records.

    Every topic partition gives each portion an equal share of its records,
    the way the topic source splits a backlog under an intake limit.
    """
    place = ["topic", "partition"]
    sizes = records.groupBy(*place).agg(F.count("*").alias("_size"))
    total, parts = sizes.agg(F.coalesce(F.sum("_size"), F.lit(0)), F.count("*")).first()
    if most <= parts:
        raise ValueError(f"a limit of {most} records is too small for {parts} topic partitions")
    # Shares are rounded up, by less than one record per partition.
    portions = max(1, -(-total // (most - parts)))
    numbered = sequence_numbers(in_blocks(records, place, ["offset"]), place, ["offset"], F.col("_block"), "_nth")
    share = F.expr(f"(_nth - 1) * {portions} div _size").cast("int")
    return numbered.join(sizes, place).select(*records.columns, share.alias("portion"))


def in_turn(records: DataFrame, path: str, most: int) -> DataFrame:
    """Stream records in arrival order, at most ``most`` per micro-batch.

    Each portion (see ``with_portion``) is one file.  After it comes a file
    with one empty record, whose micro-batch closes what the watermark has
    passed before further records arrive.  The file source takes files by
    their time, which is therefore set, so ``path`` must be on a file system
    that allows it.
    """
    spark = records.sparkSession
    turns = with_portion(records, most).withColumn("turn", F.col("portion") * 2).drop("portion")
    pauses = turns.select((F.col("turn") + 1).alias("turn")).distinct()
    (turns.unionByName(pauses, allowMissingColumns=True).repartition("turn")
     .write.partitionBy("turn").parquet(path))

    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/turn=*/part-*")
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    written = {int(f.getPath().getParent().getName().split("=")[1]): f for f in files.globStatus(pattern)}
    start = max((f.getModificationTime() for f in written.values()), default=0)
    for turn, file in sorted(written.items()):
        files.setTimes(file.getPath(), start + turn, -1)
        if files.getFileStatus(file.getPath()).getModificationTime() != start + turn:
            raise OSError(f"file times can't be set below {path}")
    return (spark.readStream.schema(turns.schema).option("maxFilesPerTrigger", "1").parquet(path)
            .drop("turn"))


ARCHIVE_SCHEMA = ("value STRING, timestamp TIMESTAMP, partition INT, offset BIGINT, "
                  "symbol STRING, hour TIMESTAMP")


def read_archive(spark: SparkSession, path: str, symbols=None, start=None, end=None) -> DataFrame:
    """Raw messages from a capture archive.

    The archive is partitioned by ``symbol`` and UTC ``hour``; ``symbols``
    and the ``[start, end)`` time range become partition filters, so only
    the matching folders are listed and read.  ``start`` and ``end`` are
    datetimes or timestamp strings.
    """
    df = spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    if symbols is not None:
        df = df.where(F.col("symbol").isin(list(symbols)))
    if start is not None:
        start_ts = F.lit(start).cast("timestamp")
        df = df.where((F.col("hour") >= F.date_trunc("hour", start_ts))
                      & (F.col("timestamp") >= start_ts))
    if end is not None:
        end_ts = F.lit(end).cast("timestamp")
        df = df.where((F.col("hour") < end_ts) & (F.col("timestamp") < end_ts))
    return df.select("value", "timestamp", "symbol", "partition", "offset", "hour")


def read_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stream the records of a folder that stands in for a topic (see ``TopicSink``).

    Such records have no position; a hash of their content stands in for the
    offset, so that only copies share it.  Their time is the capture time in
    the ``received_at`` header.
    """
    written = spark.readStream.schema("key binary, value binary, topic string, "
                                      f"headers {TOPIC_RECORD['headers'].dataType.simpleString()}").parquet(path)
    return written.select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.xxhash64("key", "value", "headers").alias("offset"),
        header_time("headers").alias("timestamp"), F.lit(0).alias("timestampType"), "headers")
