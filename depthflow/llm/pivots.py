"""Near-duplicate vectors found through an index of reference points.

Each vector is described by its nearest reference points (pivots), nearest
first.  There is an inverted list for each label and each two pivots, and a
vector is in the lists of those two that both come early in its order.  So
vectors meet only if they share at least two near pivots: near-duplicates do,
and others rarely, as the number of pivots grows with the table.  Lists are
counted on ids alone.  Vectors are fetched only for lists with two members or
more, and verified there with the exact cosine.  A pair is verified in its
first shared list only, so links are counted once without being listed.

Equal vectors are one entry of the index.  Lists longer than a cell are split
into parts, and each two parts meet in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthflow.llm.components import components
from depthflow.llm.shingles import count_links
from depthflow.llm.storage import saved
from depthflow.llm.vectors import unit_rows, usable_vectors

# Most vectors of a list that one task compares with as many others.
CELL_VECTORS = 2_048
# About as many rows of short lists go to a task's function at once.
BUNDLE_ROWS = 16_384
# The pivots for each length of vectors are chosen among about this many, whatever the table's size.
SAMPLE_VECTORS = 4_096
_COLUMNS = 4_096
# Largest cosine between two pivots.
APART = 0.7


def pivot_count(vectors: int) -> int:
    """Pivots for a table of so many vectors: 16 times the square root, between 128 and 1,024."""
    return min(max(128, 16 * math.isqrt(vectors)), 1_024)


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Reference points spread over a sample of unit vectors: each next one is the farthest from those before.

    They end when no vector is farther than ``APART`` from all of them, as
    more would cut up dense groups.
    """
    chosen = [0]
    nearest = sample @ sample[0]
    while len(chosen) < count and nearest.min() < APART:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def list_numbers(units: np.ndarray, pivots: np.ndarray, reach: int) -> np.ndarray:
    """Matrix of the lists of each vector: one for every two pivots whose ranks, from 0, add up to ``reach`` at most."""
    n = len(pivots)
    nearest = np.argsort(-(units @ pivots.T), axis=1, kind="stable")[:, :reach + 1]
    ranks = [(i, j) for j in range(1, min(reach + 1, n)) for i in range(min(j, reach - j + 1))]
    if not ranks:
        return np.zeros((len(units), 1), np.int32)
    one, other = (nearest[:, list(x)] for x in zip(*ranks))
    return (np.minimum(one, other) * n + np.maximum(one, other)).astype(np.int32)


def _describe(entries: DataFrame, pivots: dict[int, np.ndarray], reach: int) -> DataFrame:
    """Add ``lists``, the numbers of each vector's lists."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column(4).to_numpy()
            for dim in np.unique(dims):
                part = batch.filter(pa.array(dims == dim))
                numbers = list_numbers(unit_rows(part.column(3)), pivots[int(dim)], reach)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(numbers) + 1) * numbers.shape[1], pa.int32()), pa.array(numbers.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "lists"])

    return (entries.select("vec_id", "label", "copies", "embedding", "dim")
            .mapInArrow(describe, "vec_id long, label string, copies long, embedding array<double>, "
                                  "dim int, lists array<int>")
            # Tells apart different vectors of one vec_id.
            .withColumn("digest", F.xxhash64("embedding")))


def shared_lists(described: DataFrame) -> DataFrame:
    """Who is in which list, for lists with two members or more: label, dim, list, vec_id, digest and members."""
    listed = described.select("label", "dim", F.explode("lists").alias("list"), "vec_id", "digest")
    keys = ["label", "dim", "list"]
    sizes = listed.groupBy(*keys).agg(F.count("*").alias("members")).where("members > 1")
    return listed.join(sizes.hint("rebalance"), keys)


def _met_before(lists: np.ndarray, this: int) -> np.ndarray:
    """Which pairs of vectors, given by their lists, share one of a lower number than ``this``."""
    met = np.zeros((len(lists), len(lists)), bool)
    row, column = np.nonzero(lists < this)
    used, number = np.unique(lists[row, column], return_inverse=True)
    for first in range(0, len(used), _COLUMNS):
        here = (number >= first) & (number < first + _COLUMNS)
        member = np.zeros((len(lists), min(_COLUMNS, len(used) - first)), np.float32)
        member[row[here], number[here] - first] = 1
        met |= member @ member.T > 0
    return met


def _verify(threshold: float):
    def verify(table: pa.Table) -> pa.Table:
        units = unit_rows(table["embedding"])
        lists = table["lists"].combine_chunks().flatten().to_numpy().reshape(len(units), -1)
        number, ids, copies, part = (table[c].to_numpy() for c in ("list", "vec_id", "copies", "part"))
        order = np.argsort(number, kind="stable")
        found = [pa.table({c: pa.array([], pa.int64()) for c in ("doc_id", "links", "least")})]
        for rows in np.split(order, np.flatnonzero(np.diff(number[order])) + 1):
            members = units[rows]
            similar = members @ members.T >= threshold
            # Each vector is similar to itself.
            if np.count_nonzero(similar) > len(rows):
                similar &= ~_met_before(lists[rows], number[rows[0]])
                found.append(count_links(similar, ids[rows], copies[rows], part[rows]))
        return pa.concat_tables(found)

    return verify


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, pivots: int | None = None,
                           reach: int = 10) -> DataFrame:
    """Link vectors of the same label whose cosine reaches ``threshold``.

    Returns one row per vector: vec_id, n_links (others linked directly),
    component_id (smallest vec_id reachable over links, its own included) and
    kept.  Vectors that are null or zero, or hold null or non-finite
    components, and those without a label link with nothing, and vectors of
    different lengths are not compared.  ``pivots`` defaults to
    ``pivot_count``; a larger ``reach`` finds more links and compares more.
    """
    rows = usable_vectors(vectors, F.col("label").cast("string").alias("label")).where("label IS NOT NULL")
    entries = saved(rows.groupBy("label", "embedding", "dim")
                    .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    # Rare lengths take part with all their vectors.
    lengths = entries.groupBy("dim").agg((F.lit(SAMPLE_VECTORS) / F.count("*")).alias("share"))
    n_entries = entries.count()
    pivots = pivots or pivot_count(n_entries)
    chance = F.pmod(F.xxhash64("label", "embedding"), F.lit(1 << 30)) / (1 << 30)
    sample = (entries.join(F.broadcast(lengths), "dim").where(chance < F.col("share"))
              .select("dim", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").toArrow())
    points = {dim: choose_pivots(unit_rows(sample.filter(pa.compute.equal(sample["dim"], dim))["embedding"]), pivots)
              for dim in sample["dim"].unique().to_pylist()}

    described = saved(_describe(entries, points, reach), "descriptions")
    # Most lists are short, so many of them are verified in one go.
    bundles = 1 + n_entries * reach ** 2 // 4 // BUNDLE_ROWS
    bundle = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("list"), F.lit(bundles))).otherwise(-1 - F.col("list"))
    keys = ["label", "dim", "bundle", "low", "high"]
    cells = (shared_lists(described).withColumn("parts", F.ceil(F.col("members") / CELL_VECTORS).cast("int"))
             .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
             .join(described.hint("rebalance"), ["label", "dim", "vec_id", "digest"])
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))
    counted = saved(cells.withColumn("bundle", bundle)
                    .select(*keys, "list", "part", "vec_id", "copies", "embedding", "lists").groupBy(*keys)
                    .applyInArrow(_verify(threshold), "doc_id long, links long, least long"), "links")
    linked = components(counted.select(F.col("doc_id").alias("a"), F.col("least").alias("b")))
    entry = (entries.select("label", "embedding", "dim", F.col("vec_id").alias("first"), "copies")
             .join(counted.groupBy(F.col("doc_id").alias("first")).agg(F.sum("links").alias("links")),
                   "first", "left")
             .join(linked.withColumnRenamed("node", "first"), "first", "left"))
    found = (rows.join(entry, ["label", "embedding", "dim"])
             .select("vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id"))
             .dropDuplicates(["vec_id"]))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
