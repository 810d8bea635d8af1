"""Running figures over a global order, computed without one task seeing every row.

A window with no partition key sends the whole table to one task.  Here the
order column is cut into ranges at approximate quantiles; each range runs
its own window, and the ranges' maxima are carried forward through a table
with one row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def range_buckets(df: DataFrame, order_col: str, buckets: int | None = None,
                  rel_error: float = 0.001) -> tuple[DataFrame, int]:
    """Tag rows with ``_b``, the range of ``order_col`` they fall in.

    Boundaries are approximate quantiles, computed once; equal order values
    always share a range.  Returns the tagged frame and the boundary count.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    probs = [i / n for i in range(1, n)]
    bounds = sorted(set(df.approxQuantile(order_col, probs, rel_error))) if probs else []
    if not bounds:
        return df.withColumn("_b", F.lit(0)), 0
    arr = F.array(*[F.lit(b) for b in bounds])
    bucket = F.size(F.filter(arr, lambda b: b <= F.col(order_col)))
    return df.withColumn("_b", bucket), len(bounds)


def prior_max(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows whose integral
    ``order_col`` is strictly smaller; NULL when there is none."""
    tagged, _ = range_buckets(df.filter(F.col(order_col).isNotNull()), order_col)
    within = Window.partitionBy("_b").orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local", F.max(value_col).over(within))
    per_bucket = tagged.groupBy("_b").agg(F.max(value_col).alias("_bmax"))
    # The maximum over every earlier range: one row per range, and the number of ranges is fixed.
    carried = per_bucket.withColumn(
        "_carry", F.max("_bmax").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_b", "_carry")
    joined = local.join(F.broadcast(carried), "_b", "left")
    result = joined.withColumn(out_col, F.greatest("_local", "_carry")).drop("_b", "_local", "_carry")
    untouched = df.filter(F.col(order_col).isNull()).withColumn(out_col, F.lit(None).cast(
        df.schema[value_col].dataType))
    return result.unionByName(untouched)
