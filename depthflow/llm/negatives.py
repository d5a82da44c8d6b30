"""Hard negatives: rows of another label that lie nearly as close to an anchor as its positives.

Scores are integer inner products.  Most of them are never computed.  Every
vector is turned by a random rotation and stored as one bit per component,
with the length of the part that lies along this code (the alignment) and of
the part that doesn't (the residual).  Counting the bits that a code shares
with the anchor's bit-planes estimates the score, and by the Cauchy-Schwarz
inequality the true score lies no further away than the residual's length
times the anchor's.  One bit leaves wide intervals, so the residual is coded
again in the same way, and only rows whose interval still allows a place
among the results go on to the next code.  Those left at the end are scored
exactly, so nothing is missed.

The anchors visit the vectors where these are stored, a bounded number at a
time; each task returns only its best rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthflow.llm.storage import saved
from depthflow.session import work_dir

# One-bit codes per vector; each shortens the residual to about 0.6 of its length.
CODES = 6
QUERY_BITS = 8
CHUNK_ANCHORS = 16_384
BLOCK_ROWS = 8_192

_CODED = ("vec_id long, label int, dim int, vector array<long>, codes binary, "
          "aligned array<double>, residual array<double>")
_FOUND = "slot int, vec_id long, score long"


@cache
def _rotation(dim: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(dim).standard_normal((dim, dim)))[0]


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    spare = -packed.shape[-1] % 8
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, spare)]).view(np.uint64)


def _matrix(column: pa.Array, kind) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that all vectors of one have the same length, column ``dim``."""
    for batch in batches:
        dims = batch.column("dim").to_numpy()
        for dim in np.unique(dims):
            yield batch if (dims == dim).all() else batch.filter(pa.array(dims == dim))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _by_length(batches):
        rest = _matrix(batch.column("vector"), np.float64) @ _rotation(batch.column("dim")[0].as_py())
        codes, aligned, residual = [], [], []
        for _ in range(CODES):
            positive = rest >= 0
            step = np.abs(rest).mean(axis=1)
            rest = rest - np.where(positive, step[:, None], -step[:, None])
            codes.append(_words(positive))
            aligned.append(step)
            residual.append(np.sqrt((rest * rest).sum(axis=1)))
        rows = np.ascontiguousarray(np.stack(codes, axis=1)).reshape(len(rest), -1)
        per_row = lambda parts: pa.ListArray.from_arrays(
            pa.array(np.arange(len(rest) + 1) * CODES, pa.int32()), pa.array(np.stack(parts, axis=1).ravel()))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("vec_id", "label", "dim", "vector")),
             pa.array([x.tobytes() for x in rows], pa.binary()), per_row(aligned), per_row(residual)],
            ["vec_id", "label", "dim", "vector", "codes", "aligned", "residual"])


def coded_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Write vec_id, label, the integer vector floor(scale * x) and its codes; other columns are left out."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                         & F.coalesce(F.forall("embedding", number), F.lit(False)) & (F.size("embedding") > 0))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return saved(rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"),
                             F.size("embedding").alias("dim"), whole.alias("vector")).mapInArrow(_encode, _CODED),
                 "codes")


@dataclass
class Anchors:
    """Anchors of one vector length, and the slots to be filled for each.

    Slot s wants the ``k`` best rows for anchor ``of[s]`` with a score from
    ``low[s]`` to ``high[s]``; the slots of an anchor are neighbours.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    slots: np.ndarray
    of: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _kth(values: np.ndarray, k: int) -> float:
    return -np.inf if len(values) < k else float(np.partition(values, -k)[-k])


class Estimator:
    """Bounds for the scores of one anchor, from the stored codes."""

    def __init__(self, anchor: np.ndarray):
        turned = anchor.astype(np.float64) @ _rotation(len(anchor))
        self.length = float(np.sqrt(turned @ turned))
        self.total, self.least = turned.sum(), turned.min()
        self.step = max((turned.max() - self.least) / (2 ** QUERY_BITS - 1), 1e-12)
        levels = np.rint((turned - self.least) / self.step).astype(np.int64)
        self.error = float(np.abs(turned - self.least - levels * self.step).sum())
        self.planes = _words((levels >> np.arange(QUERY_BITS)[:, None] & 1).astype(bool))

    def product(self, codes: np.ndarray) -> np.ndarray:
        """Inner product of the anchor with codes of +1 and -1, to within ``error``."""
        shared = sum(np.bitwise_count(codes & plane).sum(axis=1, dtype=np.int64) << bit
                     for bit, plane in enumerate(self.planes))
        ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
        return 2 * (self.least * ones + self.step * shared) - self.total


def _survivors(estimator: Estimator, codes: np.ndarray, aligned: np.ndarray, residual: np.ndarray,
               rows: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> np.ndarray:
    """The ``rows`` whose score may be among the ``k`` best of a slot that takes scores from low to high."""
    middle = spread = 0.0
    for level in range(CODES):
        middle = middle + aligned[rows, level] * estimator.product(codes[rows, level])
        spread = spread + aligned[rows, level] * estimator.error
        reach = spread + residual[rows, level] * estimator.length * (1 + 1e-9) + 1e-3
        least, most = middle - reach, middle + reach
        stay = np.zeros(len(rows), bool)
        for a, b in zip(low, high):
            bar = max(a, _kth(least[(least >= a) & (most <= b)], k))
            stay |= (most >= bar) & (least <= b)
        rows, middle, spread = rows[stay], middle[stay], spread[stay]
        if not len(rows):
            break
    return rows


def _best(slot: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` first rows of every slot by score, then vec_id; equal ones count once."""
    order = np.lexsort((ids, -score, slot))
    slot, ids, score = slot[order], ids[order], score[order]
    new = np.ones(len(slot), bool)
    new[1:] = (slot[1:] != slot[:-1]) | (ids[1:] != ids[:-1]) | (score[1:] != score[:-1])
    slot, ids, score = slot[new], ids[new], score[new]
    keep = np.arange(len(slot)) - np.searchsorted(slot, slot) < k
    return slot[keep], ids[keep], score[keep]


def _search(groups: dict[int, Anchors], k: int, same_label: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        estimators: dict[tuple[int, int], Estimator] = {}
        for batch in _by_length(batches):
            dim = batch.column("dim")[0].as_py()
            if dim not in groups:
                continue
            anchors = groups[dim]
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                ids, labels = block.column("vec_id").to_numpy(), block.column("label").to_numpy()
                vectors = _matrix(block.column("vector"), np.int64)
                codes = np.frombuffer(b"".join(block.column("codes").to_pylist()), np.uint64).reshape(len(ids), CODES, -1)
                aligned, residual = (_matrix(block.column(c), np.float64) for c in ("aligned", "residual"))
                found = [best]
                starts = np.searchsorted(anchors.of, np.arange(len(anchors.ids) + 1))
                for i in np.flatnonzero(np.diff(starts)):
                    slots = slice(starts[i], starts[i + 1])
                    rows = np.flatnonzero(((labels == anchors.labels[i]) == same_label) & (ids != anchors.ids[i]))
                    # What earlier blocks hold for a slot raises its bar.
                    low = anchors.low[slots].astype(np.float64)
                    for s, slot in enumerate(anchors.slots[slots]):
                        a, b = np.searchsorted(best[0], [slot, slot + 1])
                        if b - a == k:
                            low[s] = max(low[s], best[2][b - 1])
                    if (dim, i) not in estimators:
                        estimators[dim, i] = Estimator(anchors.vectors[i])
                    rows = _survivors(estimators[dim, i], codes, aligned, residual, rows, low, anchors.high[slots], k)
                    score = vectors[rows] @ anchors.vectors[i]
                    for slot, a, b in zip(anchors.slots[slots], low, anchors.high[slots]):
                        fits = (score >= a) & (score <= b)
                        found.append((np.full(int(fits.sum()), slot), ids[rows[fits]], score[fits]))
                best = _best(*(np.concatenate(x) for x in zip(*found)), k)
        yield pa.RecordBatch.from_arrays([pa.array(best[0], pa.int32()), pa.array(best[1]), pa.array(best[2])],
                                         ["slot", "vec_id", "score"])

    return search


def _ranked(rows: DataFrame, groups: dict[int, Anchors], k: int, same_label: bool) -> DataFrame:
    """slot, vec_id, score and rank of the ``k`` best rows of every slot."""
    first = Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id")
    return (rows.mapInArrow(_search(groups, k, same_label), _FOUND).distinct()
            .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k))


def _grouped(anchors: pa.Table, slots: np.ndarray, of: np.ndarray, low: np.ndarray, high: np.ndarray) -> dict[int, Anchors]:
    """Anchors by vector length; ``of`` gives each slot's row in ``anchors``, in ascending order."""
    groups, dims = {}, anchors["dim"].to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        mine = np.isin(of, rows)
        part = anchors.take(pa.array(rows))
        groups[int(dim)] = Anchors(
            part["vec_id"].to_numpy(), part["label"].to_numpy(),
            _matrix(part["vector"].combine_chunks(), np.int64),
            slots[mine], np.searchsorted(rows, of[mine]), low[mine], high[mine])
    return groups


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90) -> DataFrame:
    """For each anchor and positive, the best rows of another label within a band below the positive's score.

    An anchor's positives are the ``positives`` rows of its label with the
    highest scores.  Its negatives for one of them are the ``negatives`` rows
    of other labels with the highest scores from ``least`` to ``most`` per
    cent of the positive's.  Ties go to the smaller vec_id.  Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.

    ``is_anchor`` may use vec_id only.  Rows without vec_id or label, and
    vectors that are null or empty or hold null or non-finite components,
    take no part; zero vectors do.  Vectors of different lengths are not
    compared.  Rows equal in vec_id and vector count once; if the vectors of
    an anchor's vec_id differ, the smallest is the anchor.  Scores have to
    fit 64-bit integers.
    """
    rows = coded_vectors(vectors)
    chosen = (rows.where(is_anchor).groupBy("vec_id")
              .agg(F.min(F.struct("label", "dim", "vector")).alias("it")).select("vec_id", "it.*"))
    parts = max(1, -(-rows.where(is_anchor).count() // CHUNK_ANCHORS))
    path = work_dir(vectors.sparkSession, "negatives")
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, "
              "positive_score long, negative_score long")
    for part in range(parts):
        anchors = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow().combine_chunks()
        at, ids = np.arange(anchors.num_rows), anchors["vec_id"].to_numpy()
        free = np.full(len(at), np.inf)
        near = (_ranked(rows, _grouped(anchors, at, at, -free, free), positives, True)
                .orderBy("slot", "rank").toArrow())
        of, score = near["slot"].to_numpy(), near["score"].to_numpy()
        # Whole numbers in the band: least * score <= 100 * negative <= most * score.
        low, high = -(-least * score // 100), most * score // 100
        slots = np.arange(len(of))
        asked = vectors.sparkSession.createDataFrame(pa.table({
            "slot": pa.array(slots, pa.int32()), "anchor_id": pa.array(ids[of], pa.int64()),
            "positive_id": near["vec_id"], "positive_score": near["score"]}))
        (_ranked(rows, _grouped(anchors, slots, of, low, high), negatives, False).join(asked, "slot")
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score"))
         .write.mode("append").parquet(path))
    return vectors.sparkSession.read.schema(schema).parquet(path)
