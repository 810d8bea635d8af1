"""Market-level reports over the watchlist: membership, checks, movers, quartiles, KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipscope.operators.windows import recency_order, window_input

MOVERS_PER_SIDE = 5


def zip_membership(tagged: DataFrame) -> DataFrame:
    """Per (market, REGION): matching rows and how many markets hold the REGION.

    ``tagged`` is tracker rows joined to their markets.  The second count is
    a window over REGION on the already aggregated pairs.
    """
    pairs = (tagged.filter(F.col("REGION").isNotNull())
             .groupBy("market", "REGION").agg(F.count(F.lit(1)).alias("rows")))
    return pairs.withColumn("markets", F.count(F.lit(1)).over(Window.partitionBy("REGION")))


def market_check(tagged: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per watched market: rows, ZIPs, ZIPs of its type, emptiness and shared ZIPs."""
    typed = F.coalesce(F.col("PROPERTY_TYPE") == F.col("_w_type"), F.lit(False))
    per_region = (tagged.filter(F.col("REGION").isNotNull())
                  .groupBy("market", "REGION").agg(F.max(typed).alias("_typed")))
    per_region = per_region.withColumn("_markets", F.count(F.lit(1)).over(Window.partitionBy("REGION")))
    zips = per_region.groupBy("market").agg(
        F.count(F.lit(1)).alias("zips"),
        F.count_if("_typed").alias("typed_zips"),
        F.count_if(F.col("_markets") > 1).alias("shared_zips"))
    rows = tagged.groupBy("market").agg(F.count(F.lit(1)).alias("rows"))
    return (watchlist.select("market").join(rows, "market", "left").join(zips, "market", "left")
            .select("market",
                    F.coalesce("rows", F.lit(0)).alias("rows"),
                    F.coalesce("zips", F.lit(0)).alias("zips"),
                    F.coalesce("typed_zips", F.lit(0)).alias("typed_zips"),
                    (F.coalesce("zips", F.lit(0)) == 0).alias("empty"),
                    F.coalesce("shared_zips", F.lit(0)).alias("shared_zips")))


def top_movers(summary: DataFrame, per_side: int = MOVERS_PER_SIDE) -> DataFrame:
    """Each market's ``per_side`` biggest risers and fallers by rounded change.

    ``summary`` has market, REGION, zip, pct_change and end_price.  Each
    ranking is a window with a rank limit, which Spark plans as a
    ``WindowGroupLimit`` so at most ``per_side`` rows per market leave each
    task.
    """
    priced = summary.filter(F.col("pct_change").isNotNull())
    sides = []
    for direction, order in (("up", F.col("pct_change").desc()), ("down", F.col("pct_change").asc())):
        w = Window.partitionBy("market").orderBy(order, F.col("zip"), F.col("REGION"))
        sides.append(priced.withColumn("rank", F.row_number().over(w))
                     .filter(F.col("rank") <= per_side)
                     .select("market", F.lit(direction).alias("direction"), "rank", "zip",
                             "pct_change", "end_price"))
    return sides[0].unionByName(sides[1])


def change_quartiles(summary: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per market: priced ZIP count and approximate 25th, 50th and 75th percentiles.

    ``percentile_approx`` keeps a fixed-size sketch per market and task, so
    a market's values are never gathered in one place.
    """
    q = F.percentile_approx("pct_change", [0.25, 0.5, 0.75], accuracy)
    return (summary.filter(F.col("pct_change").isNotNull())
            .groupBy("market").agg(F.count(F.lit(1)).alias("zips"), q.alias("_q"))
            .select("market", "zips", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75")))


def kpi_summary(stats: DataFrame, keys: list[str]) -> DataFrame:
    """Headline figures per market from per-ZIP window figures.

    ZIP count, ZIPs rising and falling, the median of the ZIPs' newest
    prices and of their window changes (approximate), total newest sales
    and inventory, and the newest period seen.
    """
    change = F.col("pct_change")
    return stats.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("zips"),
        F.count_if(change > 0).alias("zips_rising"),
        F.count_if(change < 0).alias("zips_falling"),
        F.percentile_approx("end_price", 0.5, 10000).alias("median_zip_price"),
        F.percentile_approx(change, 0.5, 10000).alias("median_price_change_pct"),
        F.sum("latest_homes_sold").alias("homes_sold"),
        F.sum("latest_inventory").alias("inventory"),
        F.max("end_period").alias("latest_period"),
    )


def monthly_activity(tagged: DataFrame) -> DataFrame:
    """Per (market, month) of market rows of each market's own property type:
    ZIPs reporting, total homes sold and inventory, and the approximate
    median of the ZIPs' median sale prices.

    ``tagged`` is tracker rows joined to their markets (with ``_w_type``).
    Of several rows for one ZIP and month only the one that the summaries
    would rank first counts.
    """
    rows = window_input(tagged, F.col("_w_type"), ["market"])
    first = Window.partitionBy("market", "REGION", "PERIOD_BEGIN").orderBy(*recency_order())
    return (rows.withColumn("place", F.row_number().over(first)).filter("place = 1")
            .groupBy("market", F.col("PERIOD_BEGIN").alias("month"))
            .agg(F.count("*").alias("zips"), F.sum("HOMES_SOLD").alias("homes_sold"), F.sum("INVENTORY").alias("inventory"),
                 F.percentile_approx("MEDIAN_SALE_PRICE", 0.5, 10000).alias("median_zip_price")))
