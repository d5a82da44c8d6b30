"""Remove passages that a document shares with an earlier one.

Every window of ``length`` consecutive words counts, and a passage shared by
two documents is removed from the one with the larger doc_id.  Comparing all
windows of a corpus would shuffle more than its text, so windows are found
level by level.  The first level looks at windows of half the length; of
those inside a full window only the one with the smallest hash is compared.
Equal windows choose equal halves, so nothing is lost, and one half in
about 13 is enough.  Only where a half is repeated in another document are
windows of the full length built from two halves and compared in turn.

Documents with the same words throughout are compared as wholes first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthflow.llm.storage import saved
from depthflow.llm.words import Words, window_hashes, words_of

def _digest(text: str | None) -> bytes:
    """SHA-256 of a text's words joined by one space; bytes split at the same six characters."""
    return hashlib.sha256(b" ".join((text or "").encode().split())).digest()


def _lists(values: np.ndarray, rows: np.ndarray, n_rows: int) -> pa.Array:
    """One list per row from values sorted by row."""
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(rows, np.arange(n_rows + 1)), pa.int32()),
        pa.array(values.view(np.int64), pa.int64()))


def _full_windows(words: Words, length: int) -> np.ndarray:
    """Index of the first word of every window that lies in one row."""
    n = max(0, len(words.row) - length + 1)
    return np.flatnonzero(words.row[:n] == words.row[length - 1:length - 1 + n])


def _anchors(words: Words, length: int) -> np.ndarray:
    """For every start, the smallest hash among the half windows inside the window of ``length``."""
    half = length - length // 2
    least, width = window_hashes(words.hashes, half), 1
    wanted = length - half + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    return least


def _profile(documents: DataFrame, length: int) -> DataFrame:
    """doc_id, n_words, digest of the words joined by spaces, and the distinct anchors in a row."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1)):
                starts, least = _full_windows(words, length), _anchors(words, length)
                least, rows = least[starts], words.row[starts]
                new = np.ones(len(starts), bool)
                new[1:] = (least[1:] != least[:-1]) | (rows[1:] != rows[:-1])
                bounds = words.bounds()
                texts = batch.column(1).slice(words.first_row, words.n_rows).to_pylist()
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(words.first_row, words.n_rows),
                    pa.array(np.diff(bounds), pa.int64()),
                    pa.array([_digest(x) for x in texts], pa.binary()),
                    _lists(least[new], rows[new], words.n_rows),
                ], ["doc_id", "n_words", "digest", "anchors"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        profile, "doc_id long, n_words long, digest binary, anchors array<long>")


def _windows(candidates: DataFrame, length: int) -> DataFrame:
    """Add the hashes of the full windows whose anchor is among ``hits``."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = batch.column(2)
            for words in words_of(batch.column(1)):
                starts, least = _full_windows(words, length), _anchors(words, length)
                # An anchor is repeated or not whatever document it stands in.
                shared = hits.slice(words.first_row, words.n_rows).flatten().to_numpy().view(np.uint64)
                starts = starts[np.isin(least[starts], shared)]
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(i).slice(words.first_row, words.n_rows) for i in (0, 1)),
                    _lists(window_hashes(words.hashes, length)[starts] if len(starts)
                           else np.zeros(0, np.uint64), words.row[starts], words.n_rows),
                ], ["doc_id", "text", "windows"])

    return candidates.select("doc_id", "text", "hits").mapInArrow(
        windows, "doc_id long, text string, windows array<long>")


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    """``key`` values that occur in two documents, with the first of them.

    The hint gives the result an exchange of its own, so that Spark can split
    the rows of a very common key when they are joined with it.
    """
    return (rows.groupBy(key).agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
            .where("first_doc < last_doc").select(key, "first_doc").hint("rebalance"))


def _strip(flagged: DataFrame, length: int) -> DataFrame:
    """Texts without the words that their flagged windows cover."""
    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1)):
                bounds, found = words.bounds(), window_hashes(words.hashes, length)
                kept, removed, whole = [], [], []
                for i in range(words.n_rows):
                    first, last = bounds[i], bounds[i + 1]
                    flagged = batch.column(2)[words.first_row + i].values.to_numpy().view(np.uint64)
                    hit = np.isin(found[first:max(first, last - length + 1)], flagged)
                    edges = np.zeros(last - first + 1, np.int64)
                    edges[:len(hit)] += hit
                    edges[length:length + len(hit)] -= hit
                    keep = np.cumsum(edges[:-1]) == 0
                    removed.append(int((~keep).sum()))
                    whole.append(_digest(batch.column(1)[words.first_row + i].as_py()))
                    kept.append(" ".join(
                        bytes(words.data[a:b]).decode() for a, b in
                        zip(words.starts[first:last][keep], words.ends[first:last][keep])))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(words.first_row, words.n_rows),
                    pa.array(whole, pa.binary()), pa.array(kept, pa.string()),
                    pa.array(removed, pa.int64()),
                ], ["doc_id", "digest", "text", "n_removed"])

    return flagged.select("doc_id", "text", "flagged").mapInArrow(
        strip, "doc_id long, digest binary, text string, n_removed long")


def shared_passages(documents: DataFrame, length: int = 50) -> tuple[DataFrame, DataFrame]:
    """Find the words that earlier documents already hold in the same passage.

    Returns two tables.  The first has one row per document: doc_id, n_words,
    digest (SHA-256 of its words joined by one space) and copy_of, the
    smallest doc_id with the same words if that is smaller.  The second has
    the documents, copies aside, that lose words: doc_id, digest, text (the
    words kept, joined by one space) and n_removed.

    A null or empty text has no words.  Documents without a doc_id keep all
    their words and take none from others; rows with the same doc_id take
    none from each other.
    """
    profiles = saved(_profile(documents, length), "profiles")
    firsts = (profiles.where("doc_id IS NOT NULL").groupBy("digest")
              .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")))
    copies = firsts.where("first_doc < last_doc").select("digest", "first_doc").hint("rebalance")
    summary = (profiles.select("doc_id", "n_words", "digest").join(copies, "digest", "left")
               .select("doc_id", "n_words", "digest",
                       F.when(F.col("first_doc") < F.col("doc_id"), F.col("first_doc")).alias("copy_of")))
    long_enough = profiles.where((F.col("n_words") >= length) & F.col("doc_id").isNotNull())
    originals = (long_enough.join(copies, "digest", "left")
                 .where("first_doc IS NULL OR first_doc = doc_id"))

    anchors = originals.select("doc_id", F.explode("anchors").alias("anchor"))
    hits = (anchors.join(_repeated(anchors, "anchor"), "anchor")
            .groupBy("doc_id").agg(F.collect_set("anchor").alias("hits")))
    candidates = saved(_windows(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(hits, "doc_id"),
        length), "candidates")

    windows = candidates.select("doc_id", F.explode("windows").alias("window"))
    flagged = (windows.join(_repeated(windows, "window"), "window").where("first_doc < doc_id")
               .groupBy("doc_id").agg(F.collect_set("window").alias("flagged")))
    return summary, _strip(candidates.select("doc_id", "text").join(flagged, "doc_id"), length)
