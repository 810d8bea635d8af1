"""Per-ZIP figures over the last-N window: counts, endpoints, means and changes.

Every figure is a built-in aggregate over the window rows grouped by
(keys, REGION).  The group key is the window's partition key, so the
aggregate reuses the window's shuffle and adds no exchange of its own.
Endpoints are picked by the unique rank: the newest row has the smallest
``rn`` and the oldest the largest, and a NULL price there stays NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipscope.functions.expressions import percent_change, round_half_even, zip_from_region


def window_stats(window: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per (keys, REGION) of a ranked window with every raw figure."""
    rn = F.col("rn")
    return window.groupBy(*keys, "REGION").agg(
        F.count(F.lit(1)).alias("months"),
        F.max_by("PERIOD_BEGIN", rn).alias("start_period"),
        F.min_by("PERIOD_BEGIN", rn).alias("end_period"),
        F.max_by("MEDIAN_SALE_PRICE", rn).alias("start_price"),
        F.min_by("MEDIAN_SALE_PRICE", rn).alias("end_price"),
        F.min_by("HOMES_SOLD", rn).alias("latest_homes_sold"),
        F.min_by("INVENTORY", rn).alias("latest_inventory"),
        F.avg("HOMES_SOLD").alias("avg_homes_sold"),
        F.avg("INVENTORY").alias("avg_inventory"),
    ).withColumn("pct_change", percent_change("start_price", "end_price"))


def region_period_count(stats: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return stats.select(*keys, "REGION", "months")


def first_last_price(stats: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return stats.select(*keys, "REGION", "start_period", "end_period", "start_price", "end_price")


def latest_observation(stats: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Price, sales and inventory of the single newest row, never mixed across rows."""
    return stats.select(
        *keys, "REGION",
        F.col("end_period").alias("PERIOD_BEGIN"),
        F.col("end_price").alias("MEDIAN_SALE_PRICE"),
        F.col("latest_homes_sold").alias("HOMES_SOLD"),
        F.col("latest_inventory").alias("INVENTORY"),
    )


def mean_activity(stats: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return stats.select(*keys, "REGION", "avg_homes_sold", "avg_inventory")


def window_percent_change(stats: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return stats.select(*keys, "REGION", "pct_change")


def incomplete_windows(stats: DataFrame, n: int, keys: Sequence[str] = ()) -> DataFrame:
    """Regions whose figures will be short or missing: under N rows or a bad endpoint."""
    out = stats.select(
        *keys, "REGION", "months",
        F.col("start_price").isNull().alias("null_start"),
        F.coalesce(F.col("start_price") == 0, F.lit(False)).alias("zero_start"),
        F.col("end_price").isNull().alias("null_end"),
        F.col("end_period").alias("newest_period"),
    )
    return out.filter((F.col("months") < n) | F.col("null_start") | F.col("zero_start") | F.col("null_end"))


def trend_summary(stats: DataFrame, keys: Sequence[str] = (), ordered: bool = True,
                  keep_region: bool = False) -> DataFrame:
    """The trend summary: prices to whole units, percentages and means to one place.

    Ordered by the rounded change, biggest riser first, NULLs last, then zip.
    ``keep_region`` keeps the REGION label, which tells apart regions that
    show the same zip.
    """
    out = stats.select(
        *keys,
        *(["REGION"] if keep_region else []),
        zip_from_region("REGION").alias("zip"),
        F.col("months"),
        round_half_even("start_price", 0).alias("start_price"),
        round_half_even("end_price", 0).alias("end_price"),
        round_half_even("pct_change", 1).alias("pct_change"),
        round_half_even("avg_homes_sold", 1).alias("avg_homes_sold"),
        round_half_even("avg_inventory", 1).alias("avg_inventory"),
    )
    if ordered:
        out = out.orderBy(*keys, F.col("pct_change").desc_nulls_last(), F.col("zip"))
    return out


def zip_snapshot(stats: DataFrame, keys: Sequence[str] = (), ordered: bool = True) -> DataFrame:
    """Newest price, sales and inventory per ZIP, with the window's rounded change."""
    out = stats.select(
        *keys,
        zip_from_region("REGION").alias("zip_code"),
        F.col("end_price").alias("median_sale_price"),
        round_half_even("pct_change", 1).alias("price_change_pct_12mo"),
        F.col("latest_homes_sold").alias("homes_sold"),
        F.col("latest_inventory").alias("inventory"),
    )
    if ordered:
        out = out.orderBy(*keys, "zip_code")
    return out
