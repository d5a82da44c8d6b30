"""The operators of this package applied to whole tables of a data folder.

Each function takes the session and a folder with ``documents.parquet`` and
``embeddings.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depthflow.llm import (
    languages, mixing, neighbours, packing, passages, phrases, pivots, pseudonyms, shingles, suffixes, toxicity,
    wavelet,
)
from depthflow.llm.tokens import tokenizer_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


@cache
def _random_key(application: str) -> str:
    return secrets.token_hex(32)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret behind pseudonyms: the setting depthflow.pseudonym.key, or one drawn for this application.

    A drawn key is not kept, so pseudonyms of different runs only agree if
    the setting is given.
    """
    return spark.conf.get("depthflow.pseudonym.key", None) or _random_key(spark.sparkContext.applicationId)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Change a setting of the session for the jobs that run inside."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def fold(parts: int) -> Column:
    """Part of the documents a row belongs to, by the CRC-32 of its doc_id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document when sources weigh 5, 2 and 1 in turn."""
    plan = mixing.mix_plan(documents(spark, data_dir), weights=(5.0, 2.0, 1.0), max_repeats=3)
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("times")).alias("taken"), "source", "times")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 2,048 tokens."""
    return packing.pack(packing.token_pieces(documents(spark, data_dir), tokenizer_path(), end_id=0))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into wavelet-matrix shards and read every document's ids back."""
    return wavelet.shard_round_trip(documents(spark, data_dir), tokenizer_path(), end_id=1)


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document keeps when passages of 50 words stay only in their first document."""
    summary, changed = passages.shared_passages(documents(spark, data_dir), length=50)
    changed = (changed.select("doc_id", "digest", "n_removed", F.sha2("text", 256).alias("_kept"))
               .dropDuplicates(["doc_id", "digest"]))
    copied = F.col("copy_of").isNotNull() & (F.col("n_words") >= 50)
    return (summary.join(changed, ["doc_id", "digest"], "left")
            .select("doc_id", "n_words",
                    F.when(copied, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0)))
                    .alias("n_removed"),
                    F.when(copied, F.sha2(F.lit(""), 256))
                    .otherwise(F.coalesce("_kept", F.lower(F.hex("digest")))).alias("kept_sha256")))


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes each document keeps when every string of 200 bytes that occurs more than once is removed."""
    summary, changed = suffixes.repeated_strings(documents(spark, data_dir), length=200)
    changed = changed.select("digest", "n_removed", "n_spans", F.sha2("kept", 256).alias("_kept"))
    whole = F.col("copied") & (F.col("n_bytes") >= 200)
    return (summary.join(changed, "digest", "left")
            .select("doc_id", "n_bytes",
                    F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                    F.when(whole, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
                    F.when(whole, F.sha2(F.lit(""), 256))
                    .otherwise(F.coalesce("_kept", F.lower(F.hex("digest")))).alias("kept_sha256")))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words of each language."""
    return phrases.collocations(documents(spark, data_dir), least=30, longest=4, top=2_000)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates and number of links of every document."""
    return (shingles.near_duplicates(documents(spark, data_dir))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of vectors with the same label and a cosine of 0.93 or more."""
    return pivots.near_duplicate_vectors(embeddings(spark, data_dir), threshold=0.93)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every row whose vec_id is divisible by 50."""
    return neighbours.nearest(embeddings(spark, data_dir), F.col("vec_id") % 50 == 0, k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    texts = documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    labels = labels.where((fold(5) != 0) & F.col("toxic").isNotNull()).hint("merge")
    # Lets Spark drop most texts without a label before it shuffles the rest.
    with setting(spark, "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", "0"):
        model = toxicity.train(texts.join(labels, "doc_id"))
    return (toxicity.score(texts, model)
            .select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = documents(spark, data_dir)
    model = languages.train(docs.where(fold(3) != 1))
    return (languages.predict(docs.select("doc_id", "text"), model)
            .select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format."""
    return (pseudonyms.pseudonymise(documents(spark, data_dir), key=pseudonym_key(spark))
            .select("doc_id", "text", "n_replaced"))
