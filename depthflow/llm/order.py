"""Running totals over a whole table, or over groups of any size, without one task holding them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthflow.session import cut_lineage


def add_total_before(df: DataFrame, value: Column, order: Sequence[str], name: str,
                     by: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that come earlier in ``order``.

    With ``by``, totals start anew for every combination of those columns
    (nulls form a group).  Rows are range-sorted into blocks, so a large
    group is spread over many tasks; only one total per block and group
    meets in a single place.
    """
    keys = [*by, *order]
    blocks = cut_lineage(df.withColumn("_value", value.cast("long"))
                         .repartitionByRange(*keys)
                         .withColumn("_block", F.spark_partition_id()))
    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.groupBy(*by, "_block").agg(F.sum("_value").alias("_sum"))
              .select(*[F.col(c).alias(f"_by_{c}") for c in by], F.col("_block").alias("_of"),
                      F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))
    same = F.col("_block") == F.col("_of")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    within = (Window.partitionBy("_block", *by).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (blocks.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .join(starts, same)
            .withColumn(name, F.col("_start") + F.col("_within"))
            .select(*df.columns, name))
