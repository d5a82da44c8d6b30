"""Stores: round trips, versioned folders, upserts and connector options."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from depthflow.plans import batch, stores, streams
from depthflow.sinks.documents import (
    DocumentStore, read_upserted, upsert_documents, write_folder,
)
from depthflow.sources.topic import read_topic


def test_partitioned_folder_reads_back_plainly_and_takes_no_second_copy(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="folder-"), "out")
    df = spark.sql("SELECT id AS x, nullif(id % 3, 0) AS part FROM range(10)")
    write_folder(df, root, ("part",))
    with pytest.raises(AnalysisException):
        write_folder(df, root, ("part",))
    assert sorted(r.x for r in spark.read.parquet(root).collect()) == list(range(10))


def test_upsert_keeps_one_document_per_id(spark, data_root):
    store = DocumentStore(path=os.path.join(tempfile.mkdtemp(prefix="ups-"), "bigvolume"))
    ids = batch.alert_ids(spark, f"{data_root}/sf0.001")
    upsert_documents(ids.where("level < 5"), store)
    upsert_documents(ids, store)
    upsert_documents(ids.where("level >= 2"), store)
    stored = read_upserted(spark, store)
    assert stored.count() == ids.select("_id").distinct().count()
    assert stored.select("_id").distinct().count() == stored.count()


def test_alert_ids_follow_symbol_time_update_and_level(spark, data_root):
    ids = batch.alert_ids(spark, f"{data_root}/odd")
    keys = ids.select("symbol", "timestamp", "lastUpdateId", "level").distinct().count()
    assert ids.select("_id").distinct().count() == keys
    assert ids.select("_id", "symbol", "timestamp", "lastUpdateId", "level").distinct().count() \
        == keys


def test_window_upsert_equals_batch_totals(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = streams.window_upsert(spark, folder).drop("_id")
    want = batch.tumbling_depth(spark, folder)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_backfill_and_archive_hold_every_row_once(spark, data_root):
    folder = f"{data_root}/odd"
    assert stores.alert_backfill(spark, folder).count() == batch.symbol_alerts(spark, folder).count()
    archive = stores.capture_archive(spark, folder)
    assert archive.count() == batch.distinct_topic_records(spark, folder).count()
    assert archive.where("symbol is null").count() > 0


def test_mongo_store_options():
    # Made up for the test: an address that points nowhere.
    store = DocumentStore(uri="mongodb://store.example:27017", database="book",
                          collection="bigvolume")
    assert store.format == "mongodb"
    assert store.options() == {"connection.uri": "mongodb://store.example:27017",
                               "database": "book", "collection": "bigvolume"}
    with pytest.raises(ValueError):
        DocumentStore(uri="mongodb://store.example:27017").options()


def test_topic_source_asks_for_the_kafka_format(spark):
    # The Kafka connector is not installed here; the reader must name it.
    # Made up for the test: a broker address that points nowhere.
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        read_topic(spark, "broker.example:9092", "book-depth")


def test_spool_caps_records_per_file_and_keeps_every_record(spark, data_root):
    import pyarrow.parquet as pq

    from depthflow.sources.topic import spool

    recs = spark.read.parquet(f"{data_root}/sf0.001/topic_log.parquet")
    path = os.path.join(tempfile.mkdtemp(prefix="spool-"), "spool")
    spool(recs, path, 40)
    sizes = [pq.ParquetFile(os.path.join(path, f)).metadata.num_rows
             for f in os.listdir(path) if f.endswith(".parquet")]
    assert max(sizes) <= 40
    assert len(sizes) >= -(-recs.count() // 40)
    assert spark.read.parquet(path).exceptAll(recs).count() == 0
    assert sum(sizes) == recs.count()


def test_archive_scans_prune_by_symbol_and_hour(spark, data_root):
    import io
    from contextlib import redirect_stdout

    from depthflow.sources.topic import read_archive

    folder = f"{data_root}/sf0.01"
    out = os.path.join(tempfile.mkdtemp(prefix="arch-"), "archive")
    stores.capture_archive_job(batch.topic_log(spark, folder), out)
    sel = read_archive(spark, out, symbols=["KELPUSDQ"], start="2025-02-03 09:30:00",
                       end="2025-02-03 10:00:00")
    buf = io.StringIO()
    with redirect_stdout(buf):
        sel.explain(mode="formatted")
    partition_filters = [ln for ln in buf.getvalue().splitlines() if "PartitionFilters" in ln]
    assert partition_filters and "symbol" in partition_filters[0] and "hour" in partition_filters[0]
    decoded = batch.decode_records(spark, folder)
    want = (decoded.where("symbol = 'KELPUSDQ' AND timestamp >= '2025-02-03 09:30:00' "
                          "AND timestamp < '2025-02-03 10:00:00'")
            .dropDuplicates(["partition", "offset"]))
    assert sel.count() == want.count() > 0


def test_topic_subscription_options():
    from depthflow.sources.topic import topic_options

    # Made up for the test: a broker address that points nowhere.
    opts = topic_options("broker.example:9092", "book-depth", max_per_trigger=1000)
    assert opts == {"kafka.bootstrap.servers": "broker.example:9092", "subscribe": "book-depth",
                    "startingOffsets": "earliest", "includeHeaders": "true",
                    "maxOffsetsPerTrigger": "1000"}


def test_restarted_alert_upserts_leave_one_document_per_id(spark, data_root):
    folder = f"{data_root}/odd"
    stored = stores.alert_upsert(spark, folder, per_batch=50)
    want = batch.alert_ids(spark, folder).select("_id").distinct()
    assert stored.count() == want.count() > 0
    assert stored.select("_id").exceptAll(want).count() == 0
