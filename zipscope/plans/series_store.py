"""A snapshot laid out for repeated reports: each ZIP's series together, and its metro labels apart.

Reports on a market rank and sum up rows by ZIP.  Over a plain table each of them shuffles
the market's rows; here they lie bucketed by ``REGION`` once and for all.  Markets are named
by a word inside the metro label, which no Parquet scan can look for.  The word is looked up
among the snapshot's distinct labels instead, and the labels found filter the scan.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipscope.operators import summaries as S
from zipscope.operators.filters import market_predicate
from zipscope.plans.markets import watchlist_stats
from zipscope.session import run_dir, stored
from zipscope.sources.tracker import newest_snapshot, read_table

BUCKETS = 32
#: Labels named in a scan's filter, at most; a watchlist that finds more reads all rows and tests each.
MOST_LABELS = 2000


class SeriesStore(NamedTuple):
    rows: DataFrame
    labels: DataFrame


def store_series(rows: DataFrame, buckets: int = BUCKETS) -> SeriesStore:
    """Store one snapshot's rows by ZIP, and the distinct states and metro labels among them."""
    spark, path = rows.sparkSession, run_dir(rows.sparkSession, "series")
    table = f"series_{path[-12:]}"
    (rows.repartition(buckets, "REGION").write.option("path", path)
     .bucketBy(buckets, "REGION").sortBy("REGION", "PERIOD_BEGIN").saveAsTable(table))
    held = spark.table(table)
    return SeriesStore(held, stored(held.select("STATE_CODE", "PARENT_METRO_REGION").distinct(), "metro-labels"))


def rows_of_markets(store: SeriesStore, watchlist: DataFrame) -> DataFrame:
    """The stored rows whose metro label belongs to any watched market."""
    wanted = watchlist.select(F.col("state_code").alias("watched_state"), "metro_word")
    found = (store.labels.join(wanted, (F.col("STATE_CODE") == F.col("watched_state")) & market_predicate(F.col("watched_state"), F.col("metro_word")))
             .select("PARENT_METRO_REGION").distinct().limit(MOST_LABELS + 1).collect())
    if len(found) > MOST_LABELS:
        return store.rows
    return store.rows.filter(F.col("PARENT_METRO_REGION").isin([r[0] for r in found]))


def stored_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every watched market's trend summary, from the newest snapshot stored by ZIP."""
    store = store_series(newest_snapshot(read_table(spark, data_dir, "zip_tracker")))
    watchlist = read_table(spark, data_dir, "market_watchlist")
    return S.trend_summary(watchlist_stats(rows_of_markets(store, watchlist), watchlist), ["market"])
