"""Toxicity of texts by comparing two class-conditional Kneser-Ney models.

As in Kneser-Ney smoothing, a word counts by the number of different words
it follows, not by how often it occurs, so a text that is copied a thousand
times weighs no more than once.  Each class has counts of its own; an
absolute discount is taken from them and given to a distribution that both
classes share, so a rare word says nothing for either class.  A text is
judged by its most toxic passage: the mean difference of the two
log-likelihoods over a few words, so long texts don't drown an insult.

The counts cover all labelled documents, and every word with more contexts
than the discount is in the model.  The words with most contexts are held in
memory.  Passages with other words are set aside, and a join looks these
words up in the written counts, so the model may outgrow any one machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from depthflow.llm.storage import saved
from depthflow.llm.words import Words, mix, words_of

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLAIN = np.zeros(256, bool)
_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


_TABLE = bytes(int(_LOWER[i]) if _PLAIN[i] else 32 for i in range(256))


def bare_words(texts: pa.Array) -> Iterator[Words]:
    """Words without case (of Latin letters) and without ASCII punctuation, which counts as white space."""
    data = pa.array([None if x is None else x.encode().translate(_TABLE).decode() for x in texts.to_pylist()],
                    pa.large_string())
    return words_of(data)


@dataclass
class ToxicityModel:
    """Difference of the log-likelihoods of words, and its calibration.

    ``words`` and ``difference`` hold the common words by hash; ``rare`` is a
    table of all others, or None if there are none, and ``most`` the largest
    difference in it, or 0.
    """

    words: np.ndarray
    difference: np.ndarray
    rare: DataFrame | None = None
    most: float = 0.0
    slope: float = 1.0
    shift: float = 0.0
    passage: int = 10


@dataclass
class Evidence:
    """Finds the sums of differences over passages, as far as the common words tell."""

    words: np.ndarray
    difference: np.ndarray
    passage: int
    complete: bool

    def passages(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(row, sum, first and last open word) of passages, and the hashes of all open words.

        Words that may be in the rare table are open.  Of the passages of a
        row that have the same open words, only the one with the largest sum
        is returned.
        """
        n = len(words.hashes)
        value, is_open = np.zeros(n), np.full(n, not self.complete)
        if len(self.words):
            place = np.minimum(np.searchsorted(self.words, words.hashes), len(self.words) - 1)
            known = self.words[place] == words.hashes
            value, is_open = np.where(known, self.difference[place], 0.0), is_open & ~known
        total, opened = np.concatenate(([0.0], np.cumsum(value))), np.concatenate(([0], np.cumsum(is_open)))
        bounds = words.bounds()
        length = np.minimum(self.passage, np.diff(bounds))[words.row]
        start = np.flatnonzero(np.arange(n) + length <= bounds[1:][words.row])
        end = start + length[start]
        row, sums, first, last = words.row[start], total[end] - total[start], opened[start], opened[end]
        new = np.flatnonzero(np.concatenate(
            ([True], (np.diff(row) != 0) | (np.diff(first) != 0) | (np.diff(last) != 0)))[:len(row)])
        best = np.maximum.reduceat(sums, new) if len(new) else sums
        return row[new], best, first[new], last[new], words.hashes[is_open]


def _contexts(labelled: DataFrame) -> DataFrame:
    """Per word hash, the number of different words it follows in toxic and in ordinary texts.

    The word before and the class travel as one number, which keeps the
    shuffle of distinct pairs small.
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy().astype(np.uint64)
            for words in bare_words(batch.column(0)):
                before = np.concatenate((np.zeros(1, np.uint64), words.hashes[:-1]))[:len(words.hashes)]
                before[words.bounds()[:-1][np.diff(words.bounds()) > 0]] = 0
                context = (before >> np.uint64(33)) << np.uint64(1) | toxic[words.first_row + words.row]
                _, at = np.unique(mix(words.hashes ^ mix(context)), return_index=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(words.hashes[at].view(np.int64)), pa.array(context[at].view(np.int64))],
                    ["word", "context"])

    return (labelled.select("text", F.col("toxic").cast("int").alias("toxic"))
            .mapInArrow(pairs, "word long, context long").distinct()
            .groupBy("word").agg(F.count_if(F.col("context") % 2 == 1).alias("toxic"),
                                 F.count_if(F.col("context") % 2 == 0).alias("ordinary")))


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of a one-variable logistic regression with a small ridge."""
    a = b = 0.0
    weight = 1 / len(x)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        ga, gb = (weight * (p - y) * x).sum() + 1e-4 * a, (weight * (p - y)).sum() + 1e-4 * b
        h = weight * p * (1 - p)
        haa, hab, hbb = (h * x * x).sum() + 1e-4, (h * x).sum(), h.sum() + 1e-4
        det = haa * hbb - hab * hab
        a, b = a - (hbb * ga - hab * gb) / det, b - (haa * gb - hab * ga) / det
    return float(a), float(b)


def _best_cut(x: np.ndarray, y: np.ndarray) -> float:
    """The value from which on calling rows toxic gives the highest F1 score."""
    order = np.argsort(-x, kind="stable")
    x, hits = x[order], np.cumsum(y[order])
    last = np.append(x[1:] != x[:-1], True)
    best = int(np.argmax(np.where(last, 2 * hits / (np.arange(1, len(x) + 1) + max(1, hits[-1])), -1)))
    return float((x[best] + x[min(best + 1, len(x) - 1)]) / 2)


def train(labelled: DataFrame, discount: float = 3.0, common: int = 1_000_000,
          calibration: int = 4_000) -> ToxicityModel:
    """Learn from rows with doc_id, text and toxic (0 or 1); others are left out.

    ``common`` is the number of words held in memory; scores don't depend on
    it.  ``calibration`` bounds the documents on which evidence is turned into a
    probability.
    """
    labelled = labelled.where("text IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "text", "toxic")
    counts = saved(_contexts(labelled), "contexts")
    totals = ("toxic", "ordinary")
    everything = counts.agg(*[F.sum(c).alias(c) for c in totals],
                            *[F.sum(F.least(F.col(c), F.lit(discount))).alias(f"{c}_spare") for c in totals])
    total = everything.first()
    sums = {c: max(1, total[c] or 0) for c in totals}
    spare = ((total["toxic_spare"] or 0) + (total["ordinary_spare"] or 0)) / sum(sums.values())
    contexts = F.col("toxic") + F.col("ordinary")

    def likely(c: str) -> Column:
        # Both classes give the same part to the shared distribution.
        return ((1 - spare) * F.greatest(F.col(c) - discount, F.lit(0.0)) / max(1.0, sums[c] - (total[f"{c}_spare"] or 0))
                + spare * contexts / sum(sums.values()))

    known = counts.where(contexts > discount).select(
        "word", contexts.alias("contexts"), F.log(likely("toxic") / likely("ordinary")).alias("difference"))
    top = known.orderBy(F.desc("contexts"), "word").limit(common).toArrow()
    rare = None
    if top.num_rows == common:
        n, word = top["contexts"][-1].as_py(), top["word"][-1].as_py()
        rare = known.where((F.col("contexts") < n) | (F.col("contexts") == n) & (F.col("word") > word))
        rare = None if rare.isEmpty() else rare.select("word", "difference")
    words = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    most = 0.0 if rare is None else max(0.0, rare.agg(F.max("difference")).first()[0])
    model = ToxicityModel(words[order], top["difference"].to_numpy()[order], rare, most)

    sample = (labelled.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(calibration)
              .distinct())
    scored = (_evidence(labelled.join(F.broadcast(sample), ["doc_id", "toxic"])
                        .select("toxic", "text"), model).select("toxic", "evidence").toArrow())
    if scored.num_rows:
        evidence, toxic = scored["evidence"].to_numpy(), scored["toxic"].to_numpy()
        model.slope = max(_logistic(evidence, toxic)[0], 1e-3)
        # A score of one half lies where the two classes part best.
        model.shift = -model.slope * _best_cut(evidence, toxic)
    return model


def _evidence(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text``, the last column, by evidence: the largest mean difference over a passage, 0 without words."""
    *others, _ = documents.schema
    names = [x.name for x in others]
    finder, most = Evidence(model.words, model.difference, model.passage, model.rare is None), model.most

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in bare_words(batch.column(len(others))):
                row, sums, first, last, hashes = finder.passages(words)
                closed = first == last
                evidence = np.full(words.n_rows, -np.inf)
                np.maximum.at(evidence, row[closed], sums[closed])
                evidence[np.diff(words.bounds()) == 0] = 0
                # A passage that cannot beat the best closed one needs no look at the rare words.
                ahead = ~closed & (sums + (last - first) * most > evidence[row])
                row, sums, first, last = (x[ahead] for x in (row, sums, first, last))
                ends = np.concatenate(([0], np.cumsum(last - first)))
                at = np.arange(ends[-1]) + np.repeat(first - ends[:-1], last - first)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[at].view(np.int64)))
                passages = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(row, np.arange(words.n_rows + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(sums), lists], ["sum", "words"]))
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(i).slice(words.first_row, words.n_rows) for i in range(len(others))],
                     pa.array(evidence), pa.array(np.clip(np.diff(words.bounds()), 1, finder.passage)), passages],
                    [*names, "evidence", "length", "passages"])

    found = documents.mapInArrow(weigh, StructType([*others]).add("evidence", "double").add("length", "long").add(
        "passages", ArrayType(StructType().add("sum", "double").add("words", ArrayType(LongType())))))
    mean = (F.col("evidence") / F.col("length")).alias("evidence")
    if model.rare is None:
        return found.select(*names, mean)
    found = saved(found.withColumn("row", F.monotonically_increasing_id()), "passages")
    asked = (found.select("row", F.posexplode("passages").alias("passage", "it"))
             .select("row", "passage", "it.sum", F.explode("it.words").alias("word")))
    best = (asked.join(model.rare, "word", "left").groupBy("row", "passage")
            .agg((F.first("sum") + F.coalesce(F.sum("difference"), F.lit(0.0))).alias("total"))
            .groupBy("row").agg(F.max("total").alias("best")))
    return (found.drop("passages").join(best, "row", "left")
            .withColumn("evidence", F.greatest("evidence", "best")).select(*names, mean))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score, the probability that a text is toxic; null and empty texts hold no evidence."""
    line = F.col("evidence") * model.slope + model.shift
    return (_evidence(documents.select("doc_id", "text"), model)
            .select("doc_id", (1 / (1 + F.exp(-line))).alias("score")))
