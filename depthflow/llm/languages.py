"""Language of texts: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies come from all labelled documents.  The weights are
trained with follow-the-regularised-leader and an elastic-net penalty on a
sample of at most ``per_language`` documents of each language, which bounds
what reaches the driver.  A temperature fitted on documents that the weights
did not see turns the model's outputs into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

UNDETERMINED = "und"
_BITS = 15
FEATURES = 1 << _BITS


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None, longest: int = 3) -> np.ndarray | None:
    """Hashed counts of the n-grams of 1 to ``longest`` characters; None for a text without letters.

    Case is ignored, and every run of other characters counts as one blank.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, np.uint32(32))
    codes = codes[letter | np.append(True, letter[:-1])]
    grams, found = np.zeros(len(codes), np.uint32), []
    for n in range(min(longest, len(codes))):
        grams = grams[:len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(1)
        found.append((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS))
    return np.bincount(np.concatenate(found), minlength=FEATURES)


@dataclass
class LanguageModel:
    """Weights by language and feature, inverse document frequencies and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(features present, their TF-IDF values scaled to length 1)."""
        there = np.flatnonzero(counts)
        values = np.log1p(counts[there]) * self.idf[there]
        return there, values / max(float(np.sqrt(values @ values)), 1e-12)

    def probabilities(self, there: np.ndarray, values: np.ndarray) -> np.ndarray:
        return _softmax(self.weights[:, there] @ values / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def fit_weights(model: LanguageModel, rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 6,
                rate: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> None:
    """Follow the regularised leader: each weight is the best one for all gradients so far under the penalties."""
    shape = model.weights.shape
    gradients, squares = np.zeros(shape), np.zeros(shape)
    order = np.random.default_rng(3)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            there, values, language = rows[i]
            weights = model.weights[:, there]
            miss = _softmax(weights @ values)
            miss[language] -= 1
            step = miss[:, None] * values
            before = squares[:, there]
            after = before + step * step
            total = gradients[:, there] + step - (np.sqrt(after) - np.sqrt(before)) / rate * weights
            gradients[:, there], squares[:, there] = total, after
            model.weights[:, there] = np.where(
                np.abs(total) <= l1, 0.0, (np.sign(total) * l1 - total) / ((1 + np.sqrt(after)) / rate + l2))


def fit_temperature(model: LanguageModel, rows: list[tuple[np.ndarray, np.ndarray, int]]) -> None:
    """The temperature under which held-back languages are likeliest."""
    if rows:
        outputs = np.array([model.weights[:, there] @ values for there, values, _ in rows])
        truth = np.arange(len(rows)), np.array([language for *_, language in rows])
        loss = lambda t: -np.log(np.maximum(_softmax(outputs / t)[truth], 1e-12)).mean()
        model.temperature = float(min(np.geomspace(0.05, 5, 60), key=loss))


def _document_frequencies(labelled: DataFrame) -> tuple[int, np.ndarray]:
    """(documents, documents that hold each feature) over all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts = ngram_counts(text.as_py())
                if counts is not None:
                    seen[:-1] += counts > 0
                    seen[-1] += 1
        there = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(seen[there])], ["feature", "n"])

    total = np.zeros(FEATURES + 1, np.int64)
    for feature, n in (labelled.select("text").mapInArrow(count, "feature long, n long")
                       .groupBy("feature").agg(F.sum("n")).collect()):
        total[feature] = n
    return int(total[-1]), total[:-1]


def train(labelled: DataFrame, per_language: int = 400) -> LanguageModel:
    """Learn from rows with doc_id, text and lang; rows without text, letters or lang are left out."""
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    n, frequency = _document_frequencies(labelled)
    # The rows with the smallest hashes are taken.  Twice as many as wanted lie below this share of
    # all hashes, so only these are put in order, however large a language is.
    order = F.xxhash64("doc_id")
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("_size"))
    share = order / F.lit(2.0 ** 64) + 0.5
    turn = Window.partitionBy("lang").orderBy(order, "doc_id")
    # One row per language; the model holds thousands of numbers for each.
    chosen = (labelled.select("doc_id", "lang").join(F.broadcast(sizes), "lang").where(share * F.col("_size") <= 2 * per_language)
              .select("doc_id", "lang").distinct().withColumn("_turn", F.row_number().over(turn))
              .where(F.col("_turn") <= per_language).select("doc_id", "lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1)):
                counts = ngram_counts(text.as_py())
                if counts is not None:
                    there = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()]), pa.array([there.astype(np.int32)], pa.list_(pa.int32())),
                         pa.array([counts[there].astype(np.int32)], pa.list_(pa.int32()))],
                        ["lang", "there", "counts"])

    # At most per_language rows of each language.
    sample = (labelled.join(F.broadcast(chosen), ["doc_id", "lang"]).select("text", "lang")
              .mapInArrow(count, "lang string, there array<int>, counts array<int>")
              .orderBy("lang", F.xxhash64("there", "counts")).toArrow())
    languages = sorted(set(sample["lang"].to_pylist()))
    model = LanguageModel(languages, np.log((1 + n) / (1 + frequency)) + 1,
                          np.zeros((len(languages), FEATURES)))
    rows = []
    for lang, there, counts in zip(*(sample[c] for c in ("lang", "there", "counts"))):
        full = np.zeros(FEATURES)
        full[there.values.to_numpy()] = counts.values.to_numpy()
        rows.append((*model.features(full), languages.index(lang.as_py())))
    fit_weights(model, [x for i, x in enumerate(rows) if i % 5])
    fit_temperature(model, rows[::5])
    return model


def predict(documents: DataFrame, model: LanguageModel, language: str = "lang_pred",
            score: str = "score") -> DataFrame:
    """Add the likeliest language of ``text`` and its probability, under the two names given.

    Columns of ``documents`` that have these names are replaced.  Texts
    that are null or hold no letter are ``und`` with score 0.
    """
    documents = documents.drop(language, score)
    place = documents.columns.index("text")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = [], []
            for text in batch.column(place):
                counts = ngram_counts(text.as_py()) if model.languages else None
                if counts is None:
                    languages.append(UNDETERMINED)
                    scores.append(0.0)
                else:
                    likely = model.probabilities(*model.features(counts))
                    languages.append(model.languages[int(likely.argmax())])
                    scores.append(float(likely.max()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()),
                                              pa.array(scores, pa.float64())],
                                             [*batch.schema.names, language, score])

    schema = StructType([*documents.schema]).add(language, "string").add(score, "double")
    return documents.mapInArrow(label, schema)
