"""Phrase collocations by relational mining of occurrences.

The relation of level k holds every place where a phrase of k frequent parts
stands, sorted by piece of text and position.  Joined with itself on
neighbouring positions it gives the phrases of k + 1 words, which are
counted in groups.  Only places of frequent phrases are written as the next
relation, since no infrequent phrase is part of a frequent one.  All places
of a document lie in one row, so the join merges two sorted lists in place
and needs no shuffle; the counts are summed per task before they travel.

Places are matched with the frequent phrases through a filter of bounded
size.  It may let others through, never the reverse, and as every level is
counted anew this changes no result.  Levels identify phrases by a hash.  A
last pass over the texts counts the remaining phrases by their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthflow.llm.order import add_total_before
from depthflow.llm.storage import saved
from depthflow.llm.words import Words, mix, words_of

UNKNOWN = "und"
# A filter has some 32 bits per phrase, and at most 2^28 bits (32 MB).
LEAST_BITS, MOST_BITS = 16, 28

_BREAK = 0x0A
_TABLE = np.arange(256, dtype=np.uint8)
_TABLE[65:91] += 32
_TABLE[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK


@dataclass
class PhraseFilter:
    """One bit per range of hashes: set if a frequent phrase lies in it."""

    words: np.ndarray
    bits: int

    @classmethod
    def of(cls, phrases: DataFrame) -> PhraseFilter:
        """Filter of the long column ``phrase``."""
        bits = min(MOST_BITS, max(LEAST_BITS, (32 * phrases.count()).bit_length()))
        place = F.shiftrightunsigned("phrase", 64 - bits)
        set_bits = (phrases.select(F.shiftright(place, 6).alias("word"),
                                   F.expr(f"shiftleft(1L, int(shiftrightunsigned(phrase, {64 - bits}) & 63))").alias("bit"))
                    .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
        words = np.zeros(1 << bits - 6, np.uint64)
        words[set_bits["word"].to_numpy()] = set_bits["bits"].to_numpy().view(np.uint64)
        return cls(words, bits)

    def __call__(self, phrases: np.ndarray) -> np.ndarray:
        place = phrases >> np.uint64(64 - self.bits)
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of the phrase made of a phrase and the one that starts a word later."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right)


def _language_hashes(languages: pa.Array) -> np.ndarray:
    coded = languages.dictionary_encode()
    hashes = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little")
              for x in coded.dictionary.to_pylist()]
    return np.array(hashes, np.uint64)[coded.indices.to_numpy()] if hashes else np.zeros(0, np.uint64)


def _occurrences(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """Words of (lang, text) rows, the hash of each in its language, and its position.

    Positions count words from the start of a document and skip one or more
    between pieces, so neighbours in a piece are those one apart.
    """
    languages = _language_hashes(batch.column(0))
    for words in words_of(batch.column(1), _TABLE):
        breaks = np.cumsum(words.data == _BREAK)[words.starts] if len(words.starts) else words.starts
        bounds = words.bounds()[:-1][words.row]
        position = np.arange(len(words.row)) - bounds
        if len(breaks):
            position += breaks - breaks[bounds]
        yield words, mix(words.hashes ^ languages[words.first_row + words.row]), position


def _counts(phrases: np.ndarray) -> pa.RecordBatch:
    found, n = np.unique(phrases, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n, pa.int64())], ["phrase", "n"])


def _relation(rows: np.ndarray, n_rows: int, position: np.ndarray, phrase: np.ndarray) -> pa.RecordBatch:
    """One row per document from places sorted by document and position."""
    ends = pa.array(np.searchsorted(rows, np.arange(n_rows + 1)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(ends, pa.array(position, pa.int32())),
         pa.ListArray.from_arrays(ends, pa.array(phrase.view(np.int64)))], ["position", "phrase"])


_PLACES = "position array<int>, phrase array<long>"


def _word_counts(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, phrase, _ in _occurrences(batch):
                yield _counts(phrase)

    return texts.mapInArrow(count, "phrase long, n long")


def _word_places(texts: DataFrame, frequent: PhraseFilter) -> DataFrame:
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, phrase, position in _occurrences(batch):
                keep = frequent(phrase)
                yield _relation(words.row[keep], words.n_rows, position[keep], phrase[keep])

    return texts.mapInArrow(places, _PLACES)


def _merge_join(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, position, phrase) of all phrases made of two neighbours in the relation."""
    sizes = batch.column(0).value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(sizes)), sizes)
    position = batch.column(0).flatten().to_numpy()
    phrase = batch.column(1).flatten().to_numpy().view(np.uint64)
    meet = np.flatnonzero((position[1:] == position[:-1] + 1) & (rows[1:] == rows[:-1]))
    return rows[meet], position[meet], _joined(phrase[meet], phrase[meet + 1])


def _longer_counts(relation: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _counts(_merge_join(batch)[2])

    return relation.mapInArrow(count, "phrase long, n long")


def _longer_places(relation: DataFrame, frequent: PhraseFilter) -> DataFrame:
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, position, phrase = _merge_join(batch)
            keep = frequent(phrase)
            yield _relation(rows[keep], batch.num_rows, position[keep], phrase[keep])

    return relation.mapInArrow(places, _PLACES)


def _named(texts: DataFrame, levels: list[PhraseFilter]) -> DataFrame:
    """Count phrases by language and words; the empty phrase counts all words."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, phrase, position in _occurrences(batch):
                text, at = words.data.tobytes(), np.arange(len(phrase))
                rows, names, counts = [], [], []
                here, n = np.unique(words.row, return_counts=True)
                rows.append(here), names.extend([""] * len(here)), counts.append(n)
                for size, frequent in enumerate(levels, 1):
                    if size > 1:
                        meet = np.flatnonzero((at[1:] == at[:-1] + 1) & (position[at[1:]] == position[at[:-1]] + 1)
                                              & (words.row[at[1:]] == words.row[at[:-1]]))
                        at, phrase = at[meet], _joined(phrase[meet], phrase[meet + 1])
                    keep = frequent(phrase)
                    at, phrase = at[keep], phrase[keep]
                    _, one, n = np.unique(phrase, return_index=True, return_counts=True)
                    first = at[one]
                    names += [b" ".join(text[a:b].split()).decode()
                              for a, b in zip(words.starts[first].tolist(), words.ends[first + size - 1].tolist())]
                    rows.append(words.row[first])
                    counts.append(n)
                rows = pa.array(words.first_row + np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), pa.array(names, pa.string()), pa.array(np.concatenate(counts), pa.int64())],
                    ["lang", "phrase", "f"])

    return (texts.mapInArrow(name, "lang string, phrase string, f long")
            .groupBy("lang", "phrase").agg(F.sum("f").alias("f")))


def frequent_phrases(texts: DataFrame, least: int, longest: int) -> DataFrame:
    """lang, phrase and f, its number of occurrences, for phrases of up to ``longest`` words that occur ``least`` times.

    ``texts`` has the columns lang and text, without nulls.  The empty phrase
    holds the number of all words.
    """
    levels: list[PhraseFilter] = []
    counts, relation = _word_counts(texts), None
    while True:
        frequent = saved(counts.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "frequent")
        levels.append(PhraseFilter.of(frequent))
        if len(levels) == longest:
            break
        relation = saved(_word_places(texts, levels[0]) if relation is None
                         else _longer_places(relation, levels[-1]), "places")
        counts = _longer_counts(relation)
    return _named(texts, levels).where((F.col("f") >= least) | (F.col("phrase") == ""))


def _words(first: Column | int, count: Column | int) -> Column:
    """Part of the array column ``words`` as a phrase."""
    return F.array_join(F.slice("words", first, count), " ")


def collocations(documents: DataFrame, least: int = 30, longest: int = 4, top: int = 2_000,
                 covered: int = 80) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together far more than apart.

    Letters A to Z lose their case.  Full stops, commas, semicolons, colons,
    exclamation and question marks and line ends divide a text into pieces,
    spaces and tabs divide these into words, and phrases lie within a piece.
    A phrase of 2 to ``longest`` words with a >= ``least`` occurrences scores
    floor(2000000 * a / (l + r)), l and r being the occurrences of its two
    parts, at the cut where that is lowest, or the first such cut.  Phrases
    are left out if a longer one that holds them has ``covered`` per cent of
    their occurrences or more.

    Returns lang, rank (from 1), phrase, a, l, r, n (the words of the
    language) and score, ties going to the larger a and then the smaller
    phrase in byte order.  Null texts are empty; a null lang counts as
    ``und``.  Repeated rows count each time.  Other columns are left out.
    """
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    found = saved(frequent_phrases(texts, least, longest), "phrases")
    phrases = found.where("phrase <> ''").withColumn("words", F.split("phrase", " "))
    several = phrases.where(F.size("words") > 1).withColumnRenamed("f", "a")

    size = F.size("words")
    part = lambda name, f: found.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    cuts = (several.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
            .select("lang", "phrase", "a", "cut", _words(1, F.col("cut")).alias("first"),
                    _words(F.col("cut") + 1, size - F.col("cut")).alias("rest"))
            .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
            .withColumn("score", F.expr("(2000000 * cast(a AS decimal(20, 0))) div (cast(l AS decimal(20, 0)) + r)")))
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("it"))
              .select("lang", "phrase", "a", "it.score", "it.l", "it.r"))

    inner = (several.where(size > 2).withColumn("count", F.explode(F.sequence(F.lit(2), size - 1)))
             .withColumn("from", F.explode(F.sequence(F.lit(1), size - F.col("count") + 1)))
             .groupBy("lang", _words(F.col("from"), F.col("count")).alias("phrase")).agg(F.max("a").alias("longer")))
    exact = lambda c: F.col(c).cast("decimal(20, 0)")
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * covered))
            .select("lang", "phrase", "a", "l", "r", "score", (-F.col("score")).alias("_score"), (-F.col("a")).alias("_a")))
    ranked = add_total_before(kept, F.lit(1), ["_score", "_a", "phrase"], "before", ["lang"])
    totals = found.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return (ranked.where(F.col("before") < top).join(totals, "lang")
            .select("lang", (F.col("before") + 1).alias("rank"), "phrase", "a", "l", "r", "n", "score"))
