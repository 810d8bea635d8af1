"""Jobs over every landed snapshot: profiles, merges, label and data checks.

Each function takes a session and the folder of Parquet tables and returns
a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipscope.functions.expressions import snapshot_date_of
from zipscope.operators import snapshots as SN
from zipscope.operators import markets_report as MR
from zipscope.operators import summaries as S
from zipscope.operators.filters import filter_market
from zipscope.operators.windows import last_n_rows, window_input
from zipscope.schemas import (DEFAULT_PROPERTY_TYPE as TYPE, DEFAULT_STATE as STATE,
                              DEFAULT_WINDOW as N, DEFAULT_WORD as WORD, TRACKER_NAMES)
from zipscope.sources.tracker import newest_snapshot, read_table, tracker_columns

# The older of the two complete snapshots, compared against the newest one.
COMPARED_SNAPSHOT = "zip_tracker/2026-02-09/tracker.tsv.gz"


def _tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zip_tracker")


def newest_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the file with the latest date in its name, as stored."""
    return newest_snapshot(_tracker(spark, data_dir)).select("source_file", *TRACKER_NAMES)


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.snapshot_profile(_tracker(spark, data_dir), read_table(spark, data_dir, "tracker_files"))


def stale_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.stale_snapshot_files(read_table(spark, data_dir, "tracker_files"))


def zip_from_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.region_labels(_tracker(spark, data_dir))


def nonstandard_region_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.nonstandard_region_labels(_tracker(spark, data_dir))


def metro_label_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.metro_label_matches(newest_snapshot(_tracker(spark, data_dir)), STATE, WORD)


def metro_zip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.metro_zip_counts(newest_snapshot(_tracker(spark, data_dir)))


def approx_metro_zip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.metro_zip_counts(newest_snapshot(_tracker(spark, data_dir)), approximate=True)


def duplicate_period_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.duplicate_period_keys(_tracker(spark, data_dir))


def validate_tracker_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unplaceable rows and return per-file problem counts.

    The quarantine (rows without REGION or PERIOD_BEGIN, with their reason)
    and the clean rows (NaN as NULL) are written, each split by file, under a
    fresh folder of the shared folder.
    """
    from zipscope.session import run_dir
    from zipscope.sources import files as FS
    base = run_dir(spark, "validated")
    counts, quarantine, clean = SN.validate_tracker_rows(_tracker(spark, data_dir))
    FS.replace_partitions(quarantine, f"{base}/quarantine", ["source_file"])
    FS.replace_partitions(clean, f"{base}/clean", ["source_file"])
    return counts


def snapshot_series_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    tracker = _tracker(spark, data_dir)
    old = tracker.filter(F.col("source_file") == COMPARED_SNAPSHOT)
    return SN.series_changes(old, newest_snapshot(tracker))


def zip_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.series_gaps(newest_snapshot(_tracker(spark, data_dir)))


def upsert_tracker_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every snapshot file into a fresh history table with its ledger of merged files."""
    from zipscope.plans.history import merge_files
    from zipscope.session import run_dir
    return merge_files(spark, run_dir(spark, "history"), _tracker(spark, data_dir))


def market_extract_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default market's rows from every file, tagged with file and date."""
    rows = filter_market(_tracker(spark, data_dir), STATE, WORD)
    return tracker_columns(rows.withColumn("snapshot_date", snapshot_date_of("source_file")),
                           "source_file", "snapshot_date")


def market_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = filter_market(newest_snapshot(_tracker(spark, data_dir)), STATE, WORD)
    return rows.agg(F.count(F.lit(1)).alias("row_count"),
                    F.min("PERIOD_BEGIN").alias("first_period"),
                    F.max("PERIOD_BEGIN").alias("last_period"))


def snapshot_trend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default market's trend summary as each snapshot file alone would give it.

    All files run in one job: ``source_file`` is a leading key of the
    window and the aggregate, so every file's summary is computed in the
    same shuffle.
    """
    tracker = _tracker(spark, data_dir)
    files = read_table(spark, data_dir, "tracker_files").select(
        F.col("file_name").alias("source_file"), "snapshot_date")
    rows = window_input(filter_market(tracker, STATE, WORD), TYPE, ["source_file"])
    stats = S.window_stats(last_n_rows(rows, N, ["source_file"]), ["source_file"])
    out = S.trend_summary(stats, ["source_file"], ordered=False)
    return (out.join(files, "source_file", "left")
            .select("source_file", "snapshot_date", *[c for c in out.columns if c != "source_file"]))


def snapshot_publication_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.publication_times(_tracker(spark, data_dir))


def _watch(spark: SparkSession, data_dir: str):
    from zipscope.plans.markets import watchlist_rows
    tracker = newest_snapshot(_tracker(spark, data_dir))
    wl = read_table(spark, data_dir, "market_watchlist")
    return watchlist_rows(tracker, wl), wl


def zip_market_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged, _ = _watch(spark, data_dir)
    return MR.zip_membership(tagged)


def watchlist_market_check(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged, wl = _watch(spark, data_dir)
    return MR.market_check(tagged, wl)


def _watch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from zipscope.plans.markets import watchlist_stats
    wl = read_table(spark, data_dir, "market_watchlist")
    stats = watchlist_stats(newest_snapshot(_tracker(spark, data_dir)), wl)
    return S.trend_summary(stats, ["market"], ordered=False, keep_region=True)


def top_price_movers_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return MR.top_movers(_watch_summary(spark, data_dir))


def approx_price_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return MR.change_quartiles(_watch_summary(spark, data_dir))


def market_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-by-month activity of every watched market in the newest snapshot."""
    tagged, _ = _watch(spark, data_dir)
    return MR.monthly_activity(tagged)


def zip_change_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ZIP's rank by window price change in every snapshot file's summary.

    Rank 1 is the biggest riser of that file's summary (ties share a rank);
    ZIPs without a change are left out.  The window is per file, and a
    file's summary holds one row per ZIP of the market.
    """
    from pyspark.sql import Window
    hist = snapshot_trend_history(spark, data_dir).filter(F.col("pct_change").isNotNull())
    w = Window.partitionBy("source_file").orderBy(F.col("pct_change").desc())
    return hist.select("source_file", "snapshot_date", "zip", "pct_change",
                       F.rank().over(w).alias("rank"))
