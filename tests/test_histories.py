"""Histories, moves and summaries of books against plain Python over the captured tables."""

import bisect
import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from depthflow.operators import book, history, summaries
from depthflow.plans import batch, stores

MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip("this copy of the tables is missing")
    return path


def snapshots_by_symbol(snaps):
    """Distinct snapshots that yield level rows, per symbol in order, sides as lists of 32-bit (price, quantity)."""
    typed = lambda side: F.transform(side, lambda e: F.array(*[
        F.get(e, F.lit(i)).try_cast("float").cast("double") for i in (0, 1)]))
    found = defaultdict(dict)
    for r in snaps.where("symbol IS NOT NULL AND bids IS NOT NULL AND asks IS NOT NULL").select(
            "symbol", "timestamp", "partition", "offset", typed("bids").alias("bid"), typed("asks").alias("ask")).collect():
        if r["bid"] or r["ask"]:
            found[r["symbol"]][r["timestamp"], r["partition"], r["offset"]] = r
    return {symbol: [rows[k] for k in sorted(rows)] for symbol, rows in found.items()}


def mid_of(r):
    best = [r[side][0][0] if r[side] and r[side][0] else None for side in ("bid", "ask")]
    mid = None if None in best else sum(best) / 2
    return mid if mid is not None and 0 < mid < math.inf else None


def test_book_history_restores_every_book(spark, folder):
    books = snapshots_by_symbol(batch.deep_snapshots(spark, folder))
    expected, last_at = set(), {}
    number = lambda x: x is not None and not math.isnan(x)
    for symbol, rows in books.items():
        open_runs = {}
        for i, r in enumerate([*rows, None]):
            now = {}
            if r is not None:
                now = {(side, p): q for side in ("bid", "ask") for p, q in r[side] or [] if number(p) and number(q)}
                last_at[symbol, r["timestamp"]] = now
            for key in [k for k, run in open_runs.items() if now.get(k) != run[0]]:
                q, first, n = open_runs.pop(key)
                expected.add((symbol, *key, first["partition"], first["offset"], q, first["timestamp"],
                              r and r["timestamp"], n))
            for key, q in now.items():
                if key in open_runs:
                    open_runs[key][2] += 1
                else:
                    open_runs[key] = [q, r, 1]
    kept = stores.book_history(spark, folder)
    rows = [tuple(r) for r in kept.collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    for symbol, time in sorted(last_at)[::max(1, len(last_at) // 3)]:
        restored = history.book_at(kept, symbol, time).collect()
        assert {(r["side"], r["price"]): r["quantity"] for r in restored} == last_at[symbol, time]


def test_fading_depth_is_the_weighted_mean(spark, folder):
    expected = {}
    total = lambda side: sum(q for _, q in side or [] if q is not None and math.isfinite(q))
    for symbol, rows in snapshots_by_symbol(batch.keyed_snapshots(spark, folder)).items():
        weight, sums, before = 0.0, np.zeros(2), None
        for r in rows:
            fade = 1.0 if before is None else 0.5 ** ((r["timestamp"] - before) / MINUTE)
            weight, before = weight * fade + 1, r["timestamp"]
            sums = sums * fade + [total(r["bid"]), total(r["ask"])]
            expected[r["partition"], r["offset"]] = (symbol, *(sums / weight))
    found = batch.fading_depth(spark, folder).collect()
    assert len(found) == len(expected)
    for r in found:
        symbol, bids, asks = expected[r["partition"], r["offset"]]
        assert r["symbol"] == symbol and [r["bids_q"], r["asks_q"]] == pytest.approx([bids, asks], rel=1e-9)


def test_weights_carry_over_periods(spark):
    times = [0, 29_000, 30_010, 30_020, 90_000, 90_000]
    text = '{"lastUpdateId":1,"bids":[["1","%d"]],"asks":[]}'
    raw = spark.createDataFrame([(text % (10 ** i), i, t) for i, t in enumerate(times)], "value string, offset long, t long"
                                ).selectExpr("*", "timestamp_seconds(t) timestamp", "'S' symbol", "'t' topic", "0 partition")
    found = {r["offset"]: r["bids_q"] for r in history.fading_depth(book.snapshots(raw, ["topic"])).collect()}
    for i, now in enumerate(times):
        weights = [0.5 ** ((now - t) / 60) for t in times[:i + 1]]
        assert found[i] == pytest.approx(sum(w * 10 ** k for k, w in enumerate(weights)) / sum(weights), rel=1e-9)


def test_bluffs_are_pulled_orders_that_moved_the_price(spark, folder):
    rows = snapshots_by_symbol(batch.keyed_snapshots(spark, folder))
    place = {(s, r["partition"], r["offset"]): i for s, all_ in rows.items() for i, r in enumerate(all_)}
    lengths = {tuple(r[:5]): r["snapshots"] for r in batch.large_order_episodes(spark, folder).collect()}
    expected = {}
    for r in batch.order_exits(spark, folder).where("outcome = 'pulled'").collect():
        key, all_ = tuple(r[:5]), rows[r["symbol"]]
        first = place[r["symbol"], r["first_partition"], r["first_offset"]]
        ended = first + lengths[key]
        a, b = mid_of(all_[first]), mid_of(all_[ended])
        sign = 1 if r["side"] == "bid" else -1
        if a and b and sign * (b / a - 1) > 0:
            end = all_[ended]["timestamp"]
            later = [mid_of(x) for x in all_[ended:] if end < x["timestamp"] <= end + MINUTE and mid_of(x)]
            expected[key] = (all_[first]["timestamp"], end, sign * (b / a - 1), sign * (1 - later[-1] / b) if later else None)
    found = {tuple(r[:5]): tuple(r[5:]) for r in batch.bluff_orders(spark, folder).collect()}
    assert set(found) == set(expected)
    for key, (first, end, push, rebound) in expected.items():
        assert found[key][:2] == (first, end) and found[key][2] == pytest.approx(push, rel=1e-9)
        assert (found[key][3] is None) == (rebound is None)
        assert rebound is None or found[key][3] == pytest.approx(rebound, rel=1e-9, abs=1e-12)


def test_comovement_equals_numpy(spark, folder):
    floor = lambda t: t.replace(second=0, microsecond=0)
    closes = {s: {floor(r["timestamp"]): mid_of(r) for r in rows if mid_of(r)}
              for s, rows in snapshots_by_symbol(batch.keyed_snapshots(spark, folder)).items()}
    closes = {s: c for s, c in closes.items() if c}
    last = max(max(c) for c in closes.values())
    moves = {}
    for s, c in closes.items():
        now, mid, moves[s] = min(c), c[min(c)], {}
        while now < last:
            now += MINUTE
            moves[s][now], mid = c.get(now, mid) / mid - 1, c.get(now, mid)
    found = {(r[0], r[1]): (r[2], r[3]) for r in batch.price_comovement(spark, folder).collect()}
    assert set(found) == {(a, b) for a in closes for b in closes if a < b}
    for (a, b), (minutes, correlation) in found.items():
        both = sorted(set(moves[a]) & set(moves[b]))
        x, y = [moves[a][t] for t in both], [moves[b][t] for t in both]
        assert minutes == len(both)
        if len(both) < 2 or min(x) == max(x) or min(y) == max(y):
            assert correlation is None
        else:
            assert correlation == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)


def _within(values, n, p, value):
    rank = math.ceil(p * n)
    low, high = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
    return low <= high and low <= rank + 0.02 * n + 1 and high >= rank - 0.02 * n - 1


def test_stored_summaries_answer_any_period(spark, folder):
    values = defaultdict(list)
    for r in batch.level_rows(spark, folder).select("symbol", "timestamp", "bids_q", "asks_q").collect():
        for side in ("bid", "ask"):
            q = r[f"{side}s_q"]
            if q is not None and not math.isnan(q):
                values[r["symbol"], side].append((r["timestamp"], q))
    day = dt.datetime(2025, 2, 3)
    odd = [(day + a * MINUTE, day + b * MINUTE) for a, b in ((480, 720), (500, 501), (490, 555), (555, 600), (490, 600))]
    hours = [(day + 60 * h * MINUTE, day + 60 * (h + 1) * MINUTE) for h in range(24)]
    given = spark.createDataFrame(odd, "period_start timestamp, period_end timestamp")
    for periods, found in ((odd, stores.quantity_summaries(spark, folder, given)), (hours, stores.quantity_summaries(spark, folder))):
        rows = {(r[0], r[2], r[3]) if periods is hours else (r[0], r[1], r[2], r[3]): r for r in found.collect()}
        expected = 0
        for start, end in periods:
            for (symbol, side), all_ in values.items():
                inside = sorted(q for t, q in all_ if start <= t < end)
                if inside:
                    expected += 1
                    r = rows[(start, symbol, side) if periods is hours else (start, end, symbol, side)]
                    assert r["n"] == len(inside)
                    assert all(_within(inside, len(inside), p, r[c]) for p, c in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")))
        assert expected == len(rows)


def test_summaries_of_a_later_capture_are_appended(spark, data_root):
    levels = batch.level_rows(spark, f"{data_root}/sf0.001")
    early, late = (summaries.minute_summaries(levels.where(f"timestamp {op} '2025-02-03 10:00:00'")) for op in ("<", ">="))
    whole = summaries.minute_summaries(levels)
    both = early.union(late)
    key = ["window_start", "symbol", "side", "n"]
    assert both.select(*key).exceptAll(whole.select(*key)).count() == 0 and both.count() == whole.count()


def test_book_history_shuffles_entries_only_to_find_runs(spark, folder):
    plan = history.book_history(batch.deep_snapshots(spark, folder))._jdf.queryExecution().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "price#" in line]
    assert shuffles and not [line for line in shuffles if " _idx#" in line]
