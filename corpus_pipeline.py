"""Turn a document collection into packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; its result
is written and read again before the next stage starts.  All stages but the
last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthflow.llm import languages, mixing, packing, pseudonyms, queries, shingles
from depthflow.llm.storage import free_name, saved
from depthflow.llm.tokens import tokenizer_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be made out: null texts and texts without a letter."""
    model = languages.train(docs)
    if not model.languages:
        # Without labels there is nothing to tell languages apart by.
        return docs.where(F.col("text").rlike(r"\p{L}"))
    language = free_name(docs, "language")
    labelled = languages.predict(docs, model, language, free_name(docs, "probability"))
    return labelled.where(F.col(language) != languages.UNDETERMINED).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each class of near-duplicates, and one of its repeated rows."""
    found = shingles.near_duplicates(docs)
    dropped = found.where("class_id < doc_id").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    # Most tables repeat no doc_id; only rows that do are compared by their text.
    repeated = saved(docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n"))
                     .where("n > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    again = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns)
    return once.unionByName(again.dropDuplicates(["doc_id", "text"]))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    return pseudonyms.pseudonymise(
        docs, queries.pseudonym_key(spark), free_name(docs, "count")).select(*docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix sources that weigh 5, 2 and 1 in turn; documents of scarce sources repeat up to three times."""
    return mixing.mix(docs, weights=(5.0, 2.0, 1.0), max_repeats=3)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every document piece in sequences of 2,048 tokens."""
    return packing.pack(packing.token_pieces(docs, tokenizer_path(), end_id=0))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("source mix", weighted_sources),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
