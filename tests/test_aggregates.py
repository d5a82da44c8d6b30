"""Combiner and weighted price, under any partitioning."""

import pytest
from pyspark.sql import functions as F

from depthflow.operators import aggregates as agg
from depthflow.operators import book

from tests.records import topic_records
from tests.test_book import EDGE_MESSAGES


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_combiner_adds_the_seed_once(spark, parts):
    df = spark.createDataFrame([(1, 1.5), (1, 2.5), (1, None), (2, None)], "g int, vwap double")
    df = df.repartition(parts)
    got = {r.g: r.c for r in df.groupBy("g").agg(agg.combine("vwap", 1.0).alias("c")).collect()}
    assert got == {1: 5.0, 2: 1.0}
    plain = {r.g: r.c for r in df.groupBy("g").agg(agg.combine("vwap").alias("c")).collect()}
    assert plain == {1: 4.0, 2: 0.0}


def test_weighted_price_per_side(spark):
    levels = book.levels(topic_records(spark, EDGE_MESSAGES[:1]))
    row = agg.vwap(levels).first()
    assert row.bids_vwap == pytest.approx(10 / 30)
    assert row.asks_vwap == pytest.approx(62.5 / 70)


def test_weighted_price_is_null_without_quantity(spark):
    # Made up for the test: a short bid entry and a zero quantity.
    msgs = [(63, '{"lastUpdateId":9,"bids":[["0.5"]],"asks":[["2","0"]]}')]
    row = agg.vwap(book.levels(topic_records(spark, msgs))).first()
    assert row.bids_vwap is None and row.asks_vwap is None


def test_sliding_totals_are_twice_tumbling(spark, data_root):
    levels = book.levels(spark.read.parquet(f"{data_root}/sf0.001/topic_log.parquet"))
    tumbling = agg.depth_totals(levels).agg(F.sum("sum_bids_q")).first()[0]
    sliding = agg.depth_totals(levels, "2 minutes", "1 minute").agg(F.sum("sum_bids_q")).first()[0]
    assert sliding == pytest.approx(2 * tumbling, rel=1e-9)


def test_repartitioning_changes_nothing(spark, data_root):
    recs = spark.read.parquet(f"{data_root}/sf0.001/topic_log.parquet")
    a = agg.depth_totals(book.levels(recs), by=["symbol"])
    b = agg.depth_totals(book.levels(recs.repartition(7, "offset")), by=["symbol"])
    rounded = [F.round(c, 3).alias(c) if c.startswith("sum") else c for c in a.columns]
    assert a.select(rounded).exceptAll(b.select(rounded)).count() == 0


def test_percentiles_are_values_of_the_group_near_their_rank(spark, data_root):
    levels = book.levels(spark.read.parquet(f"{data_root}/sf0.01/topic_log.parquet"))
    approx = {(r.symbol, r.side): r for r in agg.quantity_percentiles(levels).collect()}
    sides = (agg.side_quantities(levels).where(F.col("qty").isNotNull() & ~F.isnan("qty"))
             .groupBy("symbol", "side").agg(F.sort_array(F.collect_list("qty")).alias("v"))
             .collect())
    assert len(sides) == len(approx)
    for row in sides:
        vals, got = row.v, approx[(row.symbol, row.side)]
        n = len(vals)
        assert got.n == n
        for p, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
            rank = -(-p * n // 1)
            positions = [i + 1 for i, x in enumerate(vals) if x == value]
            assert positions and min(abs(i - rank) for i in positions) <= 0.01 * n


def test_distinct_update_estimates_within_bounds(spark, data_root):
    levels = book.levels(spark.read.parquet(f"{data_root}/sf0.01/topic_log.parquet"))
    est = agg.distinct_updates(levels)
    exact = levels.groupBy(agg.time_window(), "symbol").agg(
        F.countDistinct("lastUpdateId").alias("exact"))
    exact = exact.select(F.col("window.start").alias("ws"), F.col("symbol").alias("sym"), "exact")
    cond = (est.window_start == exact.ws) & est.symbol.eqNullSafe(exact.sym)
    rows = est.join(exact, cond, "left").collect()
    assert all(r.exact is not None for r in rows)
    errs = [abs(r.updates - r.exact) for r in rows]
    assert all(e <= 0.15 * r.exact + 1 for e, r in zip(errs, rows))
    ok = sum(e <= 0.05 * r.exact + 1 for e, r in zip(errs, rows))
    assert ok >= 0.95 * len(rows)
