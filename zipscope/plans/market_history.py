"""Reading stored markets back: bound queries for recent rows, and full price histories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipscope.functions.expressions import nan_to_null, percent_change, round_half_even, zip_from_region
from zipscope.plans.load_jobs import ingest_watchlist
from zipscope.plans.markets import watchlist_rows
from zipscope.session import run_dir, stored
from zipscope.sources import files as FS
from zipscope.sources.tracker import newest_snapshot, read_table

RECENT_ROWS_SQL = """
SELECT market, REGION, PERIOD_BEGIN, MEDIAN_SALE_PRICE, HOMES_SOLD, INVENTORY
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY REGION
           ORDER BY PERIOD_BEGIN DESC, MEDIAN_SALE_PRICE DESC NULLS LAST,
                    HOMES_SOLD DESC NULLS LAST, INVENTORY DESC NULLS LAST) AS place
  FROM {markets}
  WHERE market = :market AND PROPERTY_TYPE = :property_type
    AND REGION IS NOT NULL AND PERIOD_BEGIN IS NOT NULL
)
WHERE place <= :window_rows
ORDER BY REGION, PERIOD_BEGIN
"""


def recent_rows(markets: DataFrame, market: str, property_type: str, window_rows: int) -> DataFrame:
    """Each ZIP's latest ``window_rows`` rows of one market in the stored market table.

    The values are bound to an unchanging query, so quotes or wildcards in
    them match only themselves, and the market picks its partition.
    """
    return markets.sparkSession.sql(RECENT_ROWS_SQL, markets=markets, args={
        "market": market, "property_type": property_type, "window_rows": window_rows})


def stored_market_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every watched market's recent rows, read from the stored market table."""
    markets = ingest_watchlist(spark, data_dir)
    watched = read_table(spark, data_dir, "market_watchlist").orderBy("market").collect()
    found = [recent_rows(markets, w.market, w.property_type, w.window_rows) for w in watched]
    return reduce(DataFrame.unionAll, found) if found else recent_rows(markets, "", "", 0)


def price_history(rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every watched market's price per ZIP and period, and its change from a year earlier.

    Each row also counts as last year's price of the period one year on, so
    one grouping finds both prices without a join.  29 February has no such
    period, and none a year earlier.
    """
    key = ["market", "REGION", "PERIOD_BEGIN"]
    year_on = F.add_months("PERIOD_BEGIN", 12)
    price = nan_to_null("MEDIAN_SALE_PRICE")
    none = F.lit(None).cast("double")
    sides = F.array(
        F.struct(F.col("PERIOD_BEGIN").alias("period"), price.alias("now"), none.alias("ago"), F.lit(True).alias("held")),
        F.struct(F.when(F.day(year_on) == F.day("PERIOD_BEGIN"), year_on).alias("period"), none.alias("now"),
                 price.alias("ago"), F.lit(False).alias("held")))
    found = (watchlist_rows(rows, watchlist)
             .filter((F.col("PROPERTY_TYPE") == F.col("_w_type")) & F.col("REGION").isNotNull() & F.col("PERIOD_BEGIN").isNotNull())
             .select("market", "REGION", F.inline(sides)).withColumnRenamed("period", "PERIOD_BEGIN")
             .groupBy(*key).agg(F.max("now").alias("median_sale_price"), F.max("ago").alias("price_year_ago"), F.max("held").alias("held"))
             .filter("held"))
    change = round_half_even(percent_change("price_year_ago", "median_sale_price"), 1)
    return found.select(*key, zip_from_region("REGION").alias("zip_code"), "median_sale_price", "price_year_ago",
                        change.alias("price_change_pct_yoy"))


def zip_price_trend_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price history of every watched market, also written as one CSV a market for the dashboard."""
    history = stored(price_history(newest_snapshot(read_table(spark, data_dir, "zip_tracker")),
                                   read_table(spark, data_dir, "market_watchlist")), "price-history")
    FS.write_csv_per_key(history, f"{run_dir(spark, 'price-trends')}/csv", "market", order=["zip_code", "PERIOD_BEGIN"])
    return history
