"""Record-level operators on topic records and captured frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthflow.functions.columns import epoch_millis_text
from depthflow.schemas import RECORD_KEY


def distinct_records(records: DataFrame) -> DataFrame:
    """Drop copies of one topic record left by overlapping captures.

    A record is identified by (topic, partition, offset); copies at one
    position are identical, so any one is kept.  Producer retries sit at
    other offsets and all stay.  The shuffle is keyed on the position, so
    no key is hot.
    """
    return records.dropDuplicates(RECORD_KEY)


def frames_to_records(frames: DataFrame) -> DataFrame:
    """Captured text frames to keyed topic records, ready to publish.

    Only frames with opcode ``text`` and a payload are forwarded; the
    payload bytes are passed unchanged, valid JSON or not.  The key is the
    pair symbol and the capture time travels in a ``received_at`` header
    as whole epoch milliseconds, because the topic sink takes no record
    timestamp.
    """
    header = F.struct(F.lit("received_at").alias("key"),
                      F.encode(epoch_millis_text("received_at"), "UTF-8").alias("value"))
    return (frames.where((F.col("opcode") == "text") & F.col("payload").isNotNull())
            .select("frame_id",
                    F.encode("symbol", "UTF-8").alias("key"),
                    F.encode("payload", "UTF-8").alias("value"),
                    F.array(header).alias("headers")))
