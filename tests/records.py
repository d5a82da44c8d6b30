"""Build small topic-record tables for tests."""

from __future__ import annotations

import datetime as dt

from depthflow.schemas import TOPIC_RECORD

BASE = dt.datetime(2024, 1, 1)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def topic_records(spark, messages, key: str | None = "AAAUSD", partition: int = 0):
    """Records from (seconds after 2024-01-01 UTC, message text or None) pairs.

    Times are naive UTC datetimes; the test session pins the local zone to UTC.
    """
    rows = [(None if key is None else key.encode(), None if text is None else text.encode(),
             "book-depth", partition, i, at(t), 0, None)
            for i, (t, text) in enumerate(messages)]
    return spark.createDataFrame(rows, TOPIC_RECORD)
