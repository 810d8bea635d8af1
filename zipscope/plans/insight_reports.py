"""Jobs over the insight log, alone or against the tracker and the watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zipscope.operators import insights as I
from zipscope.operators import summaries as S
from zipscope.plans.markets import watchlist_stats
from zipscope.sources.insight_log import read_log
from zipscope.sources.tracker import newest_snapshot, read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, f"{data_dir.rstrip('/')}/insight_log.parquet")


def latest_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.latest_insight(_log(spark, data_dir))


def latest_insight_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.latest_per_market(_log(spark, data_dir))


def insight_log_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.log_activity(_log(spark, data_dir))


def insight_log_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.log_check(_log(spark, data_dir), read_table(spark, data_dir, "market_watchlist"))


def insight_finding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.finding_counts(_log(spark, data_dir))


def insight_zip_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-digit tokens in each watched market's entries, checked against its summary."""
    watchlist = read_table(spark, data_dir, "market_watchlist")
    tracker = newest_snapshot(read_table(spark, data_dir, "zip_tracker"))
    summary = S.trend_summary(watchlist_stats(tracker, watchlist), ["market"], ordered=False)
    return I.zip_mentions(_log(spark, data_dir), watchlist, summary)


def insight_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watched market: its newest insight time and how many days it lags
    the newest snapshot date; markets never commented on show NULLs."""
    from pyspark.sql import functions as F
    from zipscope.functions.expressions import snapshot_date_of
    newest = read_table(spark, data_dir, "zip_tracker").agg(
        F.max(snapshot_date_of("source_file")).alias("newest_snapshot")).first()[0]
    latest = I.latest_per_market(_log(spark, data_dir)).select("market", "generated_at")
    wl = read_table(spark, data_dir, "market_watchlist").select("market")
    return wl.join(latest, "market", "left").select(
        "market", F.col("generated_at").alias("newest_insight_at"),
        F.lit(newest).cast("date").alias("newest_snapshot"),
        F.datediff(F.lit(newest).cast("date"), F.to_date("generated_at")).alias("days_behind"))
