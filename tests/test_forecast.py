"""Price forecasts: what they may know, which rows they cover and how good they are."""

import datetime as dt
import math

import pytest

from depthflow.operators import book, prices
from depthflow.plans import batch, stores
from depthflow.session import work_dir

START = dt.datetime(2025, 2, 3, 8)
TOPS = "symbol string, timestamp timestamp, partition int, offset long, mid double"


def waves(minutes, changed_from=None):
    """Invented mids of two pairs that swing up and down; later ones can be replaced."""
    rows = []
    for n, symbol in enumerate(["AAA", "BBB"]):
        for i in range(5 * n, minutes):
            mid = 100 + math.sin(i / 3 + n)
            if changed_from is not None and i >= changed_from:
                mid = 1.0 + i % 7
            rows.append((symbol, START + dt.timedelta(minutes=i, seconds=7), 0, i, mid))
    return rows


def run(spark, rows, split=None):
    out = work_dir(spark, "forecast-test")
    found = stores.price_forecast_job(spark.createDataFrame(rows, TOPS), out, split).collect()
    return {(r["symbol"], r["window_start"]): r for r in found}, spark.read.parquet(f"{out}/errors").first()


def test_waves_are_foreseen_and_errors_reported(spark):
    found, errors = run(spark, waves(100))
    assert len(found) == 2 * 24 == errors["forecasts"]
    expected = sum((r["forecast"] - r["actual"]) ** 2 for r in found.values()) / len(found)
    assert errors["error"] == pytest.approx(expected)
    assert errors["error"] < 0.05 * errors["error_of_no_move"]


@pytest.mark.parametrize("changed", [61, 80])
def test_later_records_change_no_forecast(spark, changed):
    before, _ = run(spark, waves(100), 60)
    after, _ = run(spark, waves(100, changed_from=changed), 60)
    known = [k for k in before if k[1] < START + dt.timedelta(minutes=changed)]
    assert len(known) == 2 * (changed - 60) and before.keys() == after.keys()
    assert all(before[k]["forecast"] == pytest.approx(after[k]["forecast"], abs=1e-15) for k in known)


@pytest.mark.parametrize("minutes", [0, 1, 2, 6])
def test_short_captures_have_a_forecast_for_every_row(spark, minutes):
    found, _ = run(spark, waves(minutes), 0 if minutes == 2 else None)
    assert all(math.isfinite(r["forecast"]) and r["actual"] is not None for r in found.values())
    assert len(found) == {0: 0, 1: 0, 2: 1, 6: 1}[minutes]


@pytest.mark.parametrize("name", ["odd", "sf0.01", "sf0.1"])
def test_forecasts_over_captures(spark, data_root, name):
    folder = f"{data_root}/{name}"
    rows = stores.price_forecast(spark, folder).collect()
    mids = prices.closing_mids(book.top_of_book(batch.keyed_snapshots(spark, folder), copies=True)).collect()
    starts = [r["window_start"] for r in mids]
    first, minute = min(starts), dt.timedelta(minutes=1)
    n = (max(starts) - first) // minute + 1
    moves = {(r["symbol"], r["window_start"]): r["move"] for r in mids}
    expected = {k: moves[k[0], k[1] + minute] for k in moves if 3 * n // 4 <= (k[1] - first) // minute <= n - 2}
    assert {(r["symbol"], r["window_start"]): r["actual"] for r in rows} == expected
    assert all(math.isfinite(r["forecast"]) for r in rows)
    if name == "sf0.1":
        error = sum((r["forecast"] - r["actual"]) ** 2 for r in rows)
        assert error <= 0.6 * sum(r["actual"] ** 2 for r in rows)
