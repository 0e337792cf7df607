"""Exact SQL ``rank`` (highest first, ties share a rank, NULLs last) without
putting a whole group in one task.

``rank() OVER (PARTITION BY g ORDER BY v DESC)`` sorts every row of a group
in a single task.  Here the rank is 1 + the number of rows of the group with
a greater value, computed in pieces:

1. rows are reduced to distinct (group, value) with their counts;
2. a quantile sketch cuts each group's values into buckets, and each
   distinct value gets the number of cut points below it as its bucket, so
   buckets follow the value order;
3. rows above a bucket are a running count over the bucket totals (a few
   rows per group), and rows above a value within its bucket a running count
   over that bucket's distinct values, which spreads over as many tasks as
   there are buckets.

NULL values rank after all others, sharing 1 + the group's non-NULL rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.session import materialize


def rank_desc(df: DataFrame, group: list[str], value: str, out: str = "rank",
              buckets: int = 64, accuracy: int = 10000) -> DataFrame:
    """``df`` with an ``out`` column equal to SQL ``rank()`` over ``group``
    ordered by ``value`` descending, NULLs last."""
    keys = [*group, value]
    distinct = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    cuts = [i / buckets for i in range(1, buckets)]
    sketch = distinct.groupBy(*group).agg(
        F.percentile_approx(value, cuts, accuracy).alias("_cuts")) if group else \
        distinct.agg(F.percentile_approx(value, cuts, accuracy).alias("_cuts"))
    v = F.col(value)
    joined = distinct.join(sketch, group) if group else distinct.crossJoin(sketch)
    bucketed = materialize(joined.select(
        *keys, "_c", F.size(F.filter("_cuts", lambda c: c < v)).alias("_b")))
    totals = bucketed.groupBy(*group, "_b").agg(F.sum("_c").alias("_bc"))
    by_group = Window.partitionBy(*group) if group else Window.partitionBy()
    above_bucket = totals.select(
        *group, "_b",
        F.coalesce(F.sum("_bc").over(by_group.orderBy(F.col("_b").desc())
                                     .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_above_b"))
    in_bucket = Window.partitionBy(*group, "_b").orderBy(v.desc())
    ranked_values = (bucketed
                     .withColumn("_above_v", F.coalesce(F.sum("_c").over(
                         in_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                     .join(above_bucket, [*group, "_b"])
                     .select(*keys, (F.lit(1) + F.col("_above_b") + F.col("_above_v"))
                             .cast("int").alias(out)))
    non_null = bucketed.groupBy(*group).agg(F.sum("_c").alias("_nn")) if group else \
        bucketed.agg(F.sum("_c").alias("_nn"))
    with_rank = df.join(ranked_values, keys, "left")
    with_rank = (with_rank.join(non_null, group, "left") if group
                 else with_rank.crossJoin(F.broadcast(non_null)))
    null_rank = (F.lit(1) + F.coalesce(F.col("_nn"), F.lit(0))).cast("int")
    return with_rank.withColumn(out, F.when(v.isNull(), null_rank).otherwise(F.col(out))) \
        .drop("_nn")
