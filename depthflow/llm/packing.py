"""Pack token sequences of many lengths into as few fixed-size sequences as possible.

Pattern packing: patterns of a few lengths that fill a sequence exactly are
enumerated, non-negative least squares fits how often to repeat each pattern
so that together they use up the length histogram, the counts are rounded
down, and what remains is packed best fit first.  All of this looks at the
histogram alone, which has at most ``capacity`` entries however large the
table is; the documents are then dealt to the patterns by their rank among
those of the same length.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthflow.llm.order import add_total_before
from depthflow.llm.tokens import encoder
from depthflow.session import cut_lineage

CAPACITY = 2048


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document, cut where a document is longer than ``capacity``.

    Returns doc_id, piece (from 0), start, length and ids_crc32 (of the ids
    as little-endian unsigned 32-bit integers).  Each document ends with
    ``end_id``; a null text has no other id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids, starts in encoder(tokenizer).encode(batch.column(1), end_id):
                lengths = np.diff(starts)
                pieces = -(-lengths // capacity)
                row = np.repeat(np.arange(len(lengths)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begin = piece * capacity
                length = np.minimum(capacity, lengths[row] - begin)
                data = memoryview(ids.astype("<u4").tobytes())
                at = (starts[row] + begin) * 4
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(first + row)), pa.array(piece, pa.int32()),
                    pa.array(begin, pa.int64()), pa.array(length, pa.int64()),
                    pa.array([zlib.crc32(data[a:b]) for a, b in zip(at, at + length * 4)], pa.int64()),
                ], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def exact_patterns(lengths: np.ndarray, capacity: int, per_pair: int = 8) -> np.ndarray:
    """Rows of up to three of the given lengths (0: none) that sum to ``capacity``.

    For every length all pairs are listed, and triples in which it is the
    longest, with up to ``per_pair`` evenly spaced choices of the second.
    """
    there = np.zeros(capacity + 1, bool)
    there[lengths] = True
    found = {(capacity, 0, 0)} if there[capacity] else set()
    for a in lengths[::-1]:
        rest = capacity - a
        if 0 < rest <= a and there[rest]:
            found.add((int(a), int(rest), 0))
        seconds = lengths[(lengths < rest) & (lengths <= a) & (lengths * 2 >= rest)]
        seconds = seconds[there[rest - seconds]]
        for b in seconds[np.linspace(0, len(seconds) - 1, min(per_pair, len(seconds))).astype(int)]:
            found.add((int(a), int(b), int(rest - b)))
    return np.array(sorted(found), np.int64).reshape(-1, 3)


def fit_counts(patterns: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest to the histogram.

    Least squares by accelerated projected gradient; each pattern touches at
    most three lengths, so a step costs a few passes over the patterns.
    """
    weight = (patterns > 0).astype(float)
    used = np.bincount(patterns.ravel(), weight.ravel(), minlength=len(histogram))
    # Largest row sum of A'A bounds its largest eigenvalue.
    rate = 1.0 / max(1.0, float((used[patterns] * weight).sum(axis=1).max()))
    counts = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        made = np.bincount(patterns.ravel(), (weight * ahead[:, None]).ravel(), minlength=len(histogram))
        slope = ((made - histogram)[patterns] * weight).sum(axis=1)
        after = np.maximum(0.0, ahead - rate * slope)
        faster = (1 + (1 + 4 * momentum ** 2) ** 0.5) / 2
        ahead = after + (momentum - 1) / faster * (after - counts)
        counts, momentum = after, faster
    return counts


def pack_histogram(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Sequences that hold all lengths of a histogram: (lengths in one sequence, how many such)."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan: list[tuple[tuple[int, ...], int]] = []
    patterns = exact_patterns(np.flatnonzero(left), capacity)
    if len(patterns):
        fitted = np.floor(fit_counts(patterns, left.astype(float)) + 1e-6).astype(np.int64)
        for i in np.argsort(-fitted, kind="stable"):
            lengths = Counter(int(x) for x in patterns[i] if x)
            times = min([int(fitted[i]), *(int(left[x]) // n for x, n in lengths.items())])
            if times > 0:
                for x, n in lengths.items():
                    left[x] -= times * n
                plan.append((tuple(lengths.elements()), times))
    return plan + _best_fit(left, capacity)


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fill sequences one kind at a time: the longest length left, then always the longest that fits."""
    plan = []
    lengths = [int(x) for x in np.flatnonzero(left)]
    while lengths:
        room, chosen = capacity, Counter()
        fits = len(lengths)
        while fits:
            length = lengths[fits - 1]
            n = min(room // length, int(left[length]))
            chosen[length] = n
            room -= n * length
            fits = min(fits - 1, bisect.bisect_right(lengths, room))
        # The same filling serves until one of its lengths runs short.
        times = min(int(left[x]) // n for x, n in chosen.items())
        for x, n in chosen.items():
            left[x] -= times * n
        plan.append((tuple(chosen.elements()), times))
        lengths = [x for x in lengths if left[x]]
    return plan


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, rank after the last, first sequence, offset) of every place in the plan."""
    rank: Counter = Counter()
    slots, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            slots.append((length, rank[length], rank[length] + times, sequence, offset))
            rank[length] += times
            offset += length
        sequence += times
    return slots


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to rows with doc_id, piece and length (1 to ``capacity``).

    Every row gets a place, rows in a sequence leave no gap, and repeated rows
    get places of their own.
    """
    pieces = cut_lineage(pieces)
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = pieces.sparkSession.createDataFrame(
        _slots(pack_histogram(histogram, capacity)),
        "_length long, _from long, _to long, _sequence long, offset long")
    ranked = add_total_before(pieces, F.lit(1), ["doc_id", "piece"], "_rank", by=["length"])
    # The plan depends on the histogram alone, so its size has a bound whatever the table's is.
    return (ranked.join(F.broadcast(slots), (F.col("length") == F.col("_length"))
                        & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
            .withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("_from"))
            .select(*pieces.columns, "sequence_id", "offset"))
