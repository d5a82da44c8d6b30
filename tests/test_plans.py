"""Physical plans: parse once, stay in the JVM, shuffle only where grouping needs it."""

import io
import re
from contextlib import redirect_stdout

from depthflow.operators import aggregates as agg
from depthflow.operators import alerts, book


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def exchanges(text: str) -> list[str]:
    return re.findall(r"^\(\d+\) Exchange", text, flags=re.M)


def capture(spark, data_root):
    # Read the file directly: no spreading, so exchanges come from the query alone.
    return spark.read.parquet(f"{data_root}/sf0.01/topic_log.parquet")


def test_alerts_parse_once_without_udf_or_shuffle(spark, data_root):
    text = plan(alerts.large_orders(book.levels(capture(spark, data_root))))
    assert text.count("from_json(") == 1
    assert "PythonUDF" not in text and "BatchEvalPython" not in text
    assert not exchanges(text)
    assert "ReadSchema: struct<value:binary,timestamp:timestamp>" in text


def test_tumbling_depth_has_one_exchange_and_partial_aggregation(spark, data_root):
    text = plan(agg.depth_totals(book.levels(capture(spark, data_root))))
    assert len(exchanges(text)) == 1
    assert "hashpartitioning(window" in text
    assert "partial_sum" in text
    assert "ReadSchema: struct<value:binary,timestamp:timestamp>" in text


def test_filters_on_snapshot_fields_do_not_reparse(spark, data_root):
    from depthflow.operators import quality

    snaps = book.snapshots(book.decode(capture(spark, data_root), keep=("topic",)),
                           keep=("topic",))
    for df in (book.top_of_book(snaps, copies=True), quality.bad_level_entries(snaps),
               book.levels_per_snapshot(snaps)):
        assert plan(df).count("from_json(") == 1
