"""Ready-to-run jobs over a data folder of Parquet tables.

Each function takes a session and the folder holding the tables
(``zip_tracker.parquet``, ``market_watchlist.parquet`` ...) and returns the
job's result as a lazy DataFrame, with the default market parameters.  The
functions they call take DataFrames and parameters, for use on any tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipscope.operators import summaries as S
from zipscope.operators.filters import filter_market
from zipscope.operators.windows import recency_rank, recent_window as window_rows_of, window_input
from zipscope.plans.markets import market_stats, type_stats, watchlist_stats
from zipscope.schemas import (DEFAULT_PROPERTY_TYPE as TYPE, DEFAULT_STATE as STATE,
                              DEFAULT_WINDOW as N, DEFAULT_WORD as WORD, WINDOW_COLUMNS)
from zipscope.sources.tracker import newest_snapshot, read_table, tracker_columns


def _newest(spark: SparkSession, data_dir: str) -> DataFrame:
    return newest_snapshot(read_table(spark, data_dir, "zip_tracker"))


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_stats(_newest(spark, data_dir), STATE, WORD, TYPE, N)


def zip_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ZIPs' prices moved most over their last 12 rows, biggest riser first."""
    return S.trend_summary(_stats(spark, data_dir))


def zip_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest price, sales and inventory per ZIP of the market, with its window change."""
    return S.zip_snapshot(_stats(spark, data_dir))


def region_period_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.region_period_count(_stats(spark, data_dir))


def first_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.first_last_price(_stats(spark, data_dir))


def latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.latest_observation(_stats(spark, data_dir))


def mean_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.mean_activity(_stats(spark, data_dir))


def window_percent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.window_percent_change(_stats(spark, data_dir))


def incomplete_zip_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.incomplete_windows(_stats(spark, data_dir), N)


def recent_window(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = filter_market(_newest(spark, data_dir), STATE, WORD)
    return window_rows_of(window_input(rows, TYPE), N)


def recency_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every window-eligible row of the market numbered newest first per ZIP."""
    rows = filter_market(_newest(spark, data_dir), STATE, WORD)
    return recency_rank(window_input(rows, TYPE)).select(*WINDOW_COLUMNS, "rn")


def filter_market_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market's rows of the newest snapshot, 23 columns, NaN as NULL."""
    return tracker_columns(filter_market(_newest(spark, data_dir), STATE, WORD))


def property_type_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = filter_market(_newest(spark, data_dir), STATE, WORD)
    return S.trend_summary(type_stats(rows, N), ["property_type"])


def national_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.trend_summary(type_stats(_newest(spark, data_dir), N), ["property_type"])


def national_zip_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.zip_snapshot(type_stats(_newest(spark, data_dir), N), ["property_type"])


def watchlist_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = watchlist_stats(_newest(spark, data_dir), read_table(spark, data_dir, "market_watchlist"))
    return S.trend_summary(stats, ["market"])


def watchlist_zip_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = watchlist_stats(_newest(spark, data_dir), read_table(spark, data_dir, "market_watchlist"))
    return S.zip_snapshot(stats, ["market"])


def market_price_band_counts(spark: SparkSession, data_dir: str, width: int = 100_000) -> DataFrame:
    """Per watched market, its ZIPs per band of newest median sale price; ZIPs without a price lie in none."""
    band = (F.floor(F.col("median_sale_price") / width) * width).cast("bigint")
    return (watchlist_zip_snapshot(spark, data_dir).filter(F.col("median_sale_price").isNotNull())
            .groupBy("market", band.alias("band_from")).agg(F.count("*").alias("zips"))
            .select("market", "band_from", (F.col("band_from") + width).alias("band_to"), "zips"))
