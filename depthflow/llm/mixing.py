"""Mix documents of several sources so that each source's share of words follows its weight.

Weighted fair queueing: the documents of a source stand in a shuffled queue.
A document's virtual finish time is the number of words its source has sent
by its end, divided by the source's target.  All queues are merged in order
of finish time and the merged queue is cut at the total budget, where every
source is close to its target.  A source whose target exceeds its size goes
through its queue again, up to ``max_repeats`` times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthflow.llm.order import add_total_before
from depthflow.llm.words import WORD_PATTERN
from depthflow.session import cut_lineage


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``weight``: the given weights in turn, sources by code point with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(turn, (place % len(weights)).cast("int")))


def source_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add ``target``: each source's share of all words by weight.

    Expects ``source``, ``source_size`` and ``weight``, one row per source.
    A target stops at ``max_repeats`` times the source's size, and what is
    left over is shared again by weight among the others.  Sorted by
    size over weight, the sources that stop come first, so one pass finds the
    level at which the others share the rest.
    """
    cap = F.col("source_size") * max_repeats
    by_level = Window.orderBy((cap / F.col("weight")), F.col("source"))
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rest = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    level = rest / F.sum("weight").over(onwards)
    stops = level * F.col("weight") >= cap
    return (sources.withColumn("_level", F.when(~stops, level))
            .withColumn("_level", F.min_by("_level", F.when(F.col("_level").isNotNull(),
                                                            cap / F.col("weight"))).over(Window.partitionBy()))
            .withColumn("target", F.least(cap.cast("double"),
                                          F.coalesce(F.col("_level") * F.col("weight"), cap.cast("double"))))
            .drop("_level"))


def mix_plan(documents: DataFrame, weights: tuple[float, ...], max_repeats: int = 3,
             seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, source, size (words), source_size, target and times (0 to
    ``max_repeats``).  A null text has size 0.  Rows that share doc_id and
    source count as one document with their joint size; null ids and null
    sources are values like any other.  The order depends only on ids and
    ``seed``, so reruns agree.
    """
    sized = cut_lineage(
        documents.select("doc_id", "source",
                         F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
                         .cast("long").alias("size"))
        .groupBy("doc_id", "source").agg(F.sum("size").alias("size")))
    sources = source_targets(
        cyclic_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights),
        max_repeats)
    queue = add_total_before(sized.withColumn("_turn", F.xxhash64(F.lit(seed), "doc_id")),
                             F.col("size"), ["_turn", "doc_id"], "_before", by=["source"])
    sources = sources.withColumnRenamed("source", "_source")
    queue = cut_lineage(queue.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    finish = lambda again: ((again * F.col("source_size") + F.col("_before") + F.col("size"))
                            / F.col("target"))
    sent = (queue.where((F.col("size") > 0) & (F.col("target") > 0))
            .select("size", "_turn", F.explode(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), finish))
                    .alias("_finish")))
    merged = add_total_before(sent, F.col("size"), ["_finish", "_turn"], "_ahead")
    budget = queue.agg(F.sum("size")).first()[0] or 0
    last = (merged.where(F.col("_ahead") + F.col("size") <= budget)
            .agg(F.max("_finish")).first()[0])
    times = F.aggregate(F.sequence(F.lit(0), F.lit(max_repeats - 1)), F.lit(0),
                        lambda n, again: n + (finish(again) <= F.lit(last)).cast("int"))
    return queue.select("doc_id", "source", "size", "source_size", "target",
                        F.when((F.col("size") > 0) & (F.col("target") > 0), F.coalesce(times, F.lit(0)))
                        .otherwise(0).alias("times"))


def mix(documents: DataFrame, weights: tuple[float, ...], max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """The mixed documents: every row as often as :func:`mix_plan` takes it, other columns unchanged."""
    plan = (mix_plan(documents, weights, max_repeats, seed).where("times > 0")
            .select(F.col("doc_id").alias("_doc"), F.col("source").alias("_source"),
                    F.sequence(F.lit(1), "times").alias("_times")))
    rows = documents.select("doc_id", "source", F.struct(*documents.columns).alias("row"))
    return (rows.join(plan, F.col("doc_id").eqNullSafe(F.col("_doc"))
                      & F.col("source").eqNullSafe(F.col("_source")))
            .select("row", F.explode("_times")).select("row.*"))
