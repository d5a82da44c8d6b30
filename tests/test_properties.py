"""Generated books against a plain-Python statement of the parse and alert rules."""

import json
import math
import struct

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from depthflow.operators import alerts, book

from tests.records import topic_records

# Made up for the test: random book entries, including every odd shape a feed may send.
numbers = st.integers(min_value=0, max_value=300_000).map(lambda n: f"{n}.00000000")
odd_text = st.sampled_from(["NaN", "x", "?", "100000.00300000", "100000.00400000", ""])
element = st.one_of(numbers, numbers, numbers, odd_text,
                    st.integers(min_value=0, max_value=300_000))
entry = st.one_of(st.lists(element, min_size=2, max_size=2), st.lists(element, min_size=2, max_size=2),
                  st.lists(element, min_size=0, max_size=3), st.none())
side = st.one_of(st.lists(entry, max_size=6), st.none())
snapshot = st.fixed_dictionaries({"lastUpdateId": st.integers(1, 10**12)},
                                 optional={"bids": side, "asks": side})


def f32(text):
    """Nearest 32-bit float of a numeric text, or None."""
    if text is None:
        return None
    try:
        value = float(str(text).strip())
    except ValueError:
        return None
    if math.isnan(value):
        return value
    return struct.unpack("f", struct.pack("f", value))[0]


def expected_levels(books):
    rows = []
    for i, b in enumerate(books):
        bids, asks = b.get("bids"), b.get("asks")
        if bids is None or asks is None:
            continue
        for lvl in range(max(len(bids), len(asks))):
            bid = bids[lvl] if lvl < len(bids) else None
            ask = asks[lvl] if lvl < len(asks) else None

            def part(e, k):
                return f32(e[k]) if e is not None and len(e) > k else None
            rows.append((i, lvl, part(bid, 0), part(bid, 1), part(ask, 0), part(ask, 1)))
    return rows


def status(bq, aq):
    def large(q):
        return q is not None and (math.isnan(q) or q > 100000)
    return "sell" if large(aq) else ("buy" if large(bq) else None)


def key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(snapshot, min_size=1, max_size=25))
def test_level_rows_and_alerts_match_the_rules(spark, books):
    msgs = [(i, json.dumps(b)) for i, b in enumerate(books)]
    levels = book.levels(topic_records(spark, msgs))
    got = sorted((key((r.offset, r.level, r.bids_p, r.bids_q, r.asks_p, r.asks_q))
                  for r in levels.collect()))
    want = sorted(key(r) for r in expected_levels(books))
    assert got == want
    got_alerts = sorted((r.offset, r.level, r.status)
                        for r in alerts.label_side(levels).where("status IS NOT NULL").collect())
    want_alerts = sorted((i, lvl, status(bq, aq)) for i, lvl, _, bq, _, aq in expected_levels(books)
                         if status(bq, aq))
    assert got_alerts == want_alerts
