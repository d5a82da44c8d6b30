"""Approximate nearest neighbours by counting collisions on single projections.

Every vector is projected on a number of random directions, and each
direction keeps its own sorted array of projected values.  A query opens a
window around its own value on every array and counts how many windows each
vector falls into.  The windows widen step by step, which has the effect of
hashing anew with wider buckets, until enough vectors have collided with the
query on most directions.  Those are verified with the exact cosine.

Vectors are indexed in blocks of bounded size, and every block answers every
chunk of queries, so all rows are searched and no task holds the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthflow.llm.vectors import unit_rows, usable_vectors

BLOCK_VECTORS = 16_384
CHUNK_QUERIES = 1_024


class CollisionIndex:
    """Sorted projections of unit vectors."""

    def __init__(self, units: np.ndarray, projections: int, seed: int = 11):
        self.units = units
        self.directions = np.random.default_rng(seed).standard_normal((units.shape[1], projections))
        values = units @ self.directions
        self.order = np.argsort(values, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(values.T, self.order, axis=1)

    def candidates(self, queries: np.ndarray, wanted: int, share: float, first: float = 0.2,
                   widen: float = 1.2) -> Iterator[np.ndarray]:
        """For each query, the rows that collide on ``share`` of the directions.

        Windows start at ``first`` on either side and widen until at least
        ``wanted`` rows have collided, or all rows have.
        """
        projections, n = self.values.shape
        wanted, least = min(wanted, n), math.ceil(share * projections)
        at = (queries @ self.directions).T
        edges: list[tuple[np.ndarray, np.ndarray]] = []

        def window(step: int) -> tuple[np.ndarray, np.ndarray]:
            if step == len(edges):
                width = first * widen ** step
                edges.append(tuple(np.stack([np.searchsorted(v, x + d, side) for v, x in zip(self.values, at)])
                                   for d, side in ((-width, "left"), (width, "right"))))
            return edges[step]

        for query in range(len(queries)):
            counts, step = np.zeros(n, np.int64), 0
            # Only what each wider window adds is counted.
            low = high = window(0)[0][:, query]
            while True:
                left, right = (x[:, query] for x in window(step))
                new = [ids[a:b] for ids, a, b in zip(self.order, left, low)]
                new += [ids[a:b] for ids, a, b in zip(self.order, high, right)]
                counts += np.bincount(np.concatenate(new), minlength=n)
                hit = np.flatnonzero(counts >= least)
                if len(hit) >= wanted:
                    yield hit
                    break
                low, high, step = left, right, step + 1


def _search(k: int, projections: int, share: float, verify: float):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out: tuple[list, list, list] = ([], [], [])
        if vectors.num_rows and queries.num_rows:
            ids, query_ids = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            index = CollisionIndex(unit_rows(vectors["embedding"]), projections)
            units = unit_rows(queries["embedding"])
            # One more than k, as the query itself may be among them.
            wanted = k + 1 + math.ceil(verify * len(ids))
            for query, unit, hit in zip(query_ids, units, index.candidates(units, wanted, share)):
                hit = hit[ids[hit] != query]
                score = index.units[hit] @ unit
                best = np.lexsort((ids[hit], -score))[:k]
                out[0].append(np.full(len(best), query))
                out[1].append(ids[hit][best])
                out[2].append(score[best])
        join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
        return pa.table({"query_id": join(out[0], np.int64), "vec_id": join(out[1], np.int64),
                         "score": join(out[2], np.float64)})

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, projections: int = 96,
            share: float = 0.75, verify: float = 0.05) -> DataFrame:
    """The ``k`` rows with the largest cosine to each query row, itself excluded.

    Returns query_id, rank (from 1), vec_id and score, ties to the smaller
    vec_id.  ``verify`` is the part of each block whose collisions are
    awaited before the exact comparison; more gives a higher recall.
    Vectors that are null or zero, or hold null or non-finite components,
    take no part, and vectors of different lengths are not compared.
    """
    rows = usable_vectors(vectors, is_query.alias("is_query"))
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, chunks = max(1, -(-n // BLOCK_VECTORS)), max(1, -(-n_queries // CHUNK_QUERIES))
    place = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    indexed = rows.select("vec_id", "embedding", "dim", place(blocks).alias("block"), every(chunks).alias("chunk"))
    asked = (rows.where("is_query")
             .select("vec_id", "embedding", "dim", every(blocks).alias("block"), place(chunks).alias("chunk")))
    found = (indexed.groupBy("dim", "block", "chunk").cogroup(asked.groupBy("dim", "block", "chunk"))
             .applyInArrow(_search(k, projections, share, verify), "query_id long, vec_id long, score double"))
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
