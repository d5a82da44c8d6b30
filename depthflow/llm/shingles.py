"""Join documents whose sets of five-word n-grams have a Jaccard similarity of 0.8 or more.

Each document gets a MinHash signature, cut into bands of a few rows; the
numbers of bands and rows follow from the recall wanted at the threshold.
Documents are shuffled on their band hashes, and those that meet in a band
become candidates.  Linked candidates form groups, and within a group every
pair is verified on the full n-gram sets.

Documents with equal sets are one class and take part once, so thousands of
copies cost no more than one document.  Large groups are split into cells of
bounded size that are compared cell by cell, and only those whose sets are
close enough in size to reach the threshold.  Links are counted where they
are verified and never listed one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthflow.llm.components import components
from depthflow.llm.storage import saved
from depthflow.llm.words import Words, mix, window_hashes, words_of

# What one cell may hold: n-grams, plus 256 for each document.
CELL_WEIGHT = 1 << 19
_COLUMNS = 4096


def choose_bands(threshold: float, recall: float, max_hashes: int = 128) -> tuple[int, int]:
    """(bands, rows per band) that find a pair at the threshold with probability ``recall``.

    More rows keep more unlike pairs apart but need more bands; the largest
    number of rows whose bands stay within ``max_hashes`` is chosen.
    """
    best = None
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))
        if bands * rows > max_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError(f"{max_hashes} hashes are too few for a recall of {recall} at {threshold}")
    return best


def ngram_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each row; a row of fewer words is one n-gram, one without words none."""
    grams, bounds = window_hashes(words.hashes, size), words.bounds()
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= size:
            yield np.unique(grams[first:last - size + 1])
        elif last > first:
            yield window_hashes(words.hashes[first:last], int(last - first))
        else:
            yield grams[:0]


def _signatures(documents: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """doc_id, n (distinct n-grams), a 128-bit key of the set, and one hash per band."""
    random = np.random.default_rng(5)
    factor = random.integers(0, 2**32, (bands * rows, 1), dtype=np.uint32) | np.uint32(1)
    shift = random.integers(0, 2**32, (bands * rows, 1), dtype=np.uint32)
    salt = random.integers(0, 2**63, bands, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1)):
                n, keys, hashes = [], [], []
                for grams in ngram_sets(words, size):
                    n.append(len(grams))
                    keys.append((mix(grams).sum(dtype=np.uint64),
                                 mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)))
                    least = np.full(bands * rows, 2**32 - 1, np.uint32)
                    short = (grams >> np.uint64(32)).astype(np.uint32)
                    for i in range(0, len(short), _COLUMNS):
                        np.minimum(least, (short[i:i + _COLUMNS] * factor + shift).min(axis=1), out=least)
                    band = salt.copy()
                    for row in least.reshape(bands, rows).T:
                        band = mix(band + row)
                    hashes.append(band)
                keys = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(words.first_row, words.n_rows), pa.array(n, pa.int64()),
                    pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * bands, pa.int32()),
                                             pa.array(np.concatenate(hashes).view(np.int64))),
                ], ["doc_id", "n", "key_1", "key_2", "bands"])

    return documents.mapInArrow(sign, "doc_id long, n long, key_1 long, key_2 long, bands array<long>")


def _cells(grouped: DataFrame, threshold: float) -> DataFrame:
    """Put documents with columns component and n into the cell pairs in which they are compared.

    Adds cell, the document's own place, and pair, the two cells that meet.
    A group within CELL_WEIGHT is one cell.  In larger groups cells hold sets
    of similar size, and a cell meets those of its own size class and the
    next, which covers every pair that can reach the threshold.
    """
    weight = F.col("n") + 256
    # A little wider than 1 / threshold, so that rounding cannot part a pair by two classes.
    step = math.log(1.01 / threshold)
    totals = grouped.groupBy("component").agg(F.sum(weight).alias("_total"))
    classed = (grouped.join(totals.hint("rebalance"), "component")
               .withColumn("_class", F.when(F.col("_total") <= CELL_WEIGHT, F.lit(0))
                           .otherwise(F.floor(F.log("n") / step) + 1).cast("int")))
    parts = (classed.groupBy("component", "_class")
             .agg(F.ceil(F.sum(weight) / CELL_WEIGHT).cast("int").alias("_parts")))
    near = parts.where("_class > 0").groupBy("component").agg(
        F.map_from_entries(F.collect_list(F.struct("_class", "_parts"))).alias("_near"))
    cell = lambda size_class, part: F.struct(size_class.alias("size_class"), part.alias("part"))
    part = F.pmod(F.xxhash64("doc_id"), F.element_at("_near", F.col("_class"))).cast("int")
    count = lambda size_class: F.coalesce(F.try_element_at("_near", size_class), F.lit(0))
    upto = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    own = cell(F.col("_class"), F.col("_part"))
    pairs = F.concat(
        F.transform(upto(count(F.col("_class"))), lambda p: F.struct(
            cell(F.col("_class"), F.least("_part", p)).alias("low"),
            cell(F.col("_class"), F.greatest("_part", p)).alias("high"))),
        F.transform(upto(count(F.col("_class") + 1)), lambda p: F.struct(
            own.alias("low"), cell(F.col("_class") + 1, p).alias("high"))),
        F.transform(upto(count(F.col("_class") - 1)), lambda p: F.struct(
            cell(F.col("_class") - 1, p).alias("low"), own.alias("high"))))
    whole = F.struct(own.alias("low"), own.alias("high"))
    return (classed.join(near.hint("rebalance"), "component", "left")
            .withColumn("_part", F.when(F.col("_class") > 0, part).otherwise(0))
            .withColumn("cell", own)
            .withColumn("pairs", F.when(F.col("_class") > 0, pairs).otherwise(F.array(whole)))
            .drop("_total", "_class", "_near", "_part"))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the number of elements that each two sets share."""
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.zeros((len(sets), len(sets)), np.float32)
    # Elements of a single set count for the diagonal alone.
    number = np.cumsum(seen > 1) - 1
    often = seen[column] > 1
    row, column = row[often], number[column[often]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, (first, first + _COLUMNS))
        member = np.zeros((len(sets), min(_COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        member[row[a:b], column[a:b] - first] = 1
        shared += member @ member.T
    return shared


def least_reachable(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id reachable from every row of a symmetric boolean matrix."""
    least = ids.copy()
    top = np.iinfo(np.int64).max
    while True:
        after = np.minimum(least, np.where(linked, least, top).min(axis=1, initial=top))
        if (after == least).all():
            return least
        least = after


def count_links(similar: np.ndarray, ids: np.ndarray, copies: np.ndarray, cell: np.ndarray) -> pa.Table:
    """Per member of a cell pair: how many rows it links to, and the smallest id it reaches here.

    When two different cells meet, only pairs across them count.
    """
    np.fill_diagonal(similar, False)
    if (cell != cell[0]).any():
        similar &= cell[:, None] != cell[None, :]
    links = similar.astype(np.float64) @ copies.astype(np.float64)
    some = links > 0
    return pa.table({"doc_id": ids[some], "links": links[some].astype(np.int64),
                     "least": least_reachable(similar[some][:, some], ids[some])})


def _verify(threshold: float):
    def verify(table: pa.Table) -> pa.Table:
        sets = [x.values.to_numpy() for chunk in table["grams"].chunks for x in chunk]
        size = np.array([len(x) for x in sets], np.float64)
        shared = shared_counts(sets)
        similar = shared >= threshold * (size[:, None] + size[None, :] - shared) - 1e-9
        return count_links(similar, table["doc_id"].to_numpy(), table["copies"].to_numpy(),
                           table["cell"].to_numpy())

    return verify


def _with_grams(documents: DataFrame, size: int) -> DataFrame:
    """Replace the first column, text, by the document's n-gram set."""
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(0)):
                sets = list(ngram_sets(words, size))
                ends = np.cumsum([0] + [len(x) for x in sets])
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                             pa.array(np.concatenate(sets).view(np.int64))),
                    *(c.slice(words.first_row, words.n_rows) for c in batch.columns[1:]),
                ], ["grams", *batch.schema.names[1:]])

    rest = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in documents.schema.fields[1:])
    return documents.mapInArrow(grams, f"grams array<long>, {rest}")


def near_duplicates(documents: DataFrame, threshold: float = 0.8, size: int = 5,
                    recall: float = 0.9999) -> DataFrame:
    """Similarity join of documents on their word n-grams.

    Returns one row per row of ``documents``: doc_id, n_links (other
    documents at or above the threshold) and class_id, the smallest doc_id
    reachable over links, its own included.  A text of fewer than ``size``
    words is a single n-gram; a null text or one without words links with
    nothing, nor does a row without doc_id.  Repeated rows link with each
    other.
    """
    bands, rows = choose_bands(threshold, recall)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = saved(_signatures(texts, size, bands, rows), "signatures")
    classes = saved(signed.where("n > 0 AND doc_id IS NOT NULL").groupBy("key_1", "key_2", "n")
                    .agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"),
                         F.first("bands").alias("bands")), "classes")

    banded = classes.select("rep", F.explode("bands").alias("band"))
    buckets = (banded.groupBy("band").agg(F.min("rep").alias("first"), F.max("rep").alias("last"))
               .where("first < last").select("band", "first"))
    groups = components(banded.join(buckets.hint("rebalance"), "band")
                        .select(F.col("rep").alias("a"), F.col("first").alias("b")))

    members = (classes.select(F.col("rep").alias("doc_id"), "copies", "n")
               .join(groups.withColumnRenamed("node", "doc_id"), "doc_id"))
    members = (_cells(members, threshold)
               .select("doc_id", "copies", "component", F.xxhash64("cell").alias("cell"), "pairs"))
    # Repeated rows of one document are one member.
    found = texts.join(members, "doc_id").dropDuplicates(["doc_id"]).select(
        "text", "doc_id", "copies", "component", "cell", "pairs")
    counted = saved(_with_grams(found, size).withColumn("pair", F.explode("pairs")).drop("pairs")
                    .groupBy("component", "pair")
                    .applyInArrow(_verify(threshold), "doc_id long, links long, least long"), "links")
    linked = components(counted.select(F.col("doc_id").alias("a"), F.col("least").alias("b")))
    result = (classes.select("key_1", "key_2", "n", "rep", "copies")
              .join(counted.groupBy(F.col("doc_id").alias("rep")).agg(F.sum("links").alias("links")),
                    "rep", "left")
              .join(linked.withColumnRenamed("node", "rep"), "rep", "left"))
    return (signed.select("doc_id", "n", F.when(F.col("doc_id").isNotNull(), F.col("key_1")).alias("key_1"),
                          "key_2")
            .join(result, ["key_1", "key_2", "n"], "left")
            .select("doc_id",
                    F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
                    F.coalesce("component", "rep", "doc_id").alias("class_id")))
