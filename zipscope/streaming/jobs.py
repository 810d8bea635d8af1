"""Streaming jobs: market refresh, feeds, per-snapshot commentary, landing and checks.

Each ``*_stream`` function takes a session, the landing folders to watch and
a base folder for its outputs, ledgers and checkpoint, applies every folder
that is complete by now, and returns its result table.  Calling it again with the same
base folder resumes from the checkpoint: files already done are not read
again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipscope.functions.expressions import snapshot_date_of
from zipscope.operators import commentary as C
from zipscope.operators import insights as I
from zipscope.operators.filters import market_predicate
from zipscope.operators.snapshots import validate_tracker_rows
from zipscope.plans import landing as L
from zipscope.plans.commentary_jobs import market_feed, store_replies, summary_text
from zipscope.plans.markets import watchlist_stats
from zipscope.schemas import INSIGHT_LOG_SCHEMA, TRACKER_NAMES
from zipscope.sources import files as FS
from zipscope.sources.insight_log import read_log
from zipscope.sources.tracker_text import parse, read_lines, stored_headers
from zipscope.streaming.snapshots import (INSIGHT_LEDGER_SCHEMA, RefreshPaths, log_once, logged_markets,
                                          read_or_empty, reconcile_log, refresh_folder, run_folders)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def market_insight_step(paths: RefreshPaths, word: str, property_type: str, n: int, model: str,
                        client_factory: Callable[[], C.TextClient], log_path: str):
    """After a snapshot applies: one commentary on the market, logged once per file."""
    def step(rows: DataFrame, name: str, d) -> None:
        spark = rows.sparkSession
        table = FS.read_table_as(spark, paths.table, TRACKER_NAMES)
        stats = _stats_of_table(table, property_type, n)
        text = summary_text(stats).select("*", F.lit(word).alias("metro_word"),
                                          F.lit(property_type).alias("property_type"),
                                          F.lit(n).alias("window_rows"))
        prompt = C.prompts(text, []).select(F.lit(None).cast("string").alias("market"), "prompt")
        if prompt.isEmpty() or not logged_markets(spark, paths, name).isEmpty():
            reconcile_log(spark, paths.insights, log_path)
            return
        replies = store_replies(prompt, model, client_factory, f"{paths.replies}/{d.isoformat()}")
        log_once(spark, paths.insights, log_path, name, replies, _now())
    return step


def _stats_of_table(table: DataFrame, property_type: str, n: int) -> DataFrame:
    """Window figures of a stored market table, which is already filtered to its market."""
    from zipscope.operators.summaries import window_stats
    from zipscope.operators.windows import last_n_rows, window_input
    return window_stats(last_n_rows(window_input(table, property_type), n))


def feed_step(paths: RefreshPaths, property_type: str, n: int, log_path: str):
    """After a snapshot applies: rewrite the whole dashboard feed from the stored table."""
    def step(rows: DataFrame, name: str, d) -> None:
        spark = rows.sparkSession
        table = FS.read_table_as(spark, paths.table, TRACKER_NAMES)
        stats = _stats_of_table(table, property_type, n)
        if not stats.isEmpty():
            market_feed(stats, read_log(spark, log_path), paths.feed)
    return step


def watchlist_insight_step(paths: RefreshPaths, watchlist: DataFrame, model: str,
                           client_factory: Callable[[], C.TextClient], log_path: str):
    """After a snapshot applies: one commentary per watched market, logged once per file."""
    def step(rows: DataFrame, name: str, d) -> None:
        spark = rows.sparkSession
        tables = summary_text(watchlist_stats(rows, watchlist), ["market"])
        params = watchlist.select("market", "metro_word", "property_type", "window_rows")
        prompts = C.prompts(tables.join(params, "market", "inner"), ["market"])
        # A market logged before a restart or replay is not asked about again.
        prompts = prompts.join(logged_markets(spark, paths, name), "market", "left_anti")
        if prompts.isEmpty():
            reconcile_log(spark, paths.insights, log_path)
            return
        replies = store_replies(prompts, model, client_factory, f"{paths.replies}/{d.isoformat()}")
        log_once(spark, paths.insights, log_path, name, replies, _now())
    return step


def refresh_stream(spark: SparkSession, landing: str, schema: T.StructType, base: str,
                   state: str, word: str, steps=()) -> DataFrame:
    """Keep the market table current as snapshots land, each in a folder of its own; return the stored table."""
    paths = RefreshPaths(base)
    run_folders(spark, landing, base, refresh_folder(spark, paths, schema, state, word, list(steps)))
    return FS.read_table_as(spark, paths.table, TRACKER_NAMES)


def insight_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Which log entry each (file, market) commentary became."""
    return read_or_empty(spark, RefreshPaths(base).insights, INSIGHT_LEDGER_SCHEMA)


def land_stream(spark: SparkSession, landing: str, schema: T.StructType, base: str) -> DataFrame:
    """Land raw tracker files as they arrive; each file's partition is replaced,
    so a replayed file lands once.  Returns the landed table."""
    run_folders(spark, landing, base, lambda folder: L.land_files(spark.read.schema(schema).parquet(folder), f"{base}/tracker", f"{base}/manifest"))
    return L.read_landed(spark, f"{base}/tracker")


def landing_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Every landed file's verdict: accepted or rejected with missing columns."""
    return spark.read.schema(L.MANIFEST_SCHEMA).parquet(f"{base}/manifest")


COUNTS_SCHEMA = T.StructType([
    T.StructField("rows_scanned", T.LongType()),
    T.StructField("rows_matched", T.LongType()),
    T.StructField("file_name", T.StringType()),
])


def scan_count_stream(spark: SparkSession, landing: str, schema: T.StructType, base: str,
                      state: str, word: str) -> DataFrame:
    """Per-file scanned and matched lines as files arrive, with running totals.

    Each delivery replaces its files' rows in a per-file table; the running
    total is a window over that table (one row per file) in file date order,
    so it does not depend on the order of arrival.
    """
    path = f"{base}/file_counts"

    def apply(folder: str) -> None:
        counts = L.scan_match_counts(spark.read.schema(schema).parquet(folder), state, word)
        FS.replace_partitions(counts.select("rows_scanned", "rows_matched", "file_name"), path, ["file_name"])
    run_folders(spark, landing, base, apply)
    counts = read_or_empty(spark, path, COUNTS_SCHEMA)
    order = Window.orderBy(snapshot_date_of("file_name"), "file_name").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return counts.select("file_name", "rows_scanned", "rows_matched",
                         F.sum("rows_scanned").over(order).alias("cumulative_scanned"))


PROBLEM_SCHEMA = T.StructType([
    T.StructField("reason", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("source_file", T.StringType()),
])


def validate_stream(spark: SparkSession, landing: str, schema: T.StructType, base: str) -> DataFrame:
    """Per-file problem counts and a quarantine table, kept as files arrive.

    A file is always read whole, so repeats within a file are
    judged on all its rows; both tables are replaced per file, so a
    replayed file counts once.
    """
    def apply(folder: str) -> None:
        counts, quarantine, _ = validate_tracker_rows(spark.read.schema(schema).parquet(folder))
        FS.replace_partitions(counts.select("reason", "rows", "source_file"), f"{base}/problems",
                              ["source_file"])
        FS.replace_partitions(quarantine, f"{base}/quarantine", ["source_file"])
    run_folders(spark, landing, base, apply)
    return read_or_empty(spark, f"{base}/problems", PROBLEM_SCHEMA).select("source_file", "reason", "rows")


def latest_insight_stream(spark: SparkSession, log_landing: str, base: str) -> DataFrame:
    """Each market's newest log entry, kept by a streaming aggregation.

    The state store holds one entry per market; ``max_by`` on (time, id)
    means a late row with an older time never replaces a newer one.  The
    complete result (one row per market) replaces the output table each
    batch.
    """
    schema = T.StructType([*INSIGHT_LOG_SCHEMA.fields])
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(log_landing)
    best = F.max_by(F.struct("id", "generated_at", "model", "insights"), I.entry_order())
    latest = stream.groupBy("market").agg(best.alias("_e")).select(
        "market", "_e.id", "_e.generated_at", "_e.model", "_e.insights")
    out = f"{base}/latest"

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)
    query = (latest.writeStream.outputMode("complete").foreachBatch(apply)
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out)


REFRESH_SCHEMA = T.StructType([
    T.StructField("rows_scanned", T.LongType()),
    T.StructField("rows_matched", T.LongType()),
    T.StructField("first_period", T.DateType()),
    T.StructField("last_period", T.DateType()),
    T.StructField("zips", T.LongType()),
    T.StructField("insight_id", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
])


def raw_refresh_stream(spark: SparkSession, landing: str, base: str, log_path: str, state: str, word: str, property_type: str,
                       n: int, model: str, client_factory: Callable[[], C.TextClient]) -> DataFrame:
    """The weekly chain over raw tracker files: parse, replace the stored market table, log one insight.

    A snapshot is a folder of plain or gzip text files whose path holds its date; they may split it in any
    way, each with a header. Files that lack a required column are left out, and a snapshot without a data
    line in the others changes nothing. Returns a row for each applied snapshot: lines scanned and matched,
    the periods and ZIPs of its market, and the id of its log entry, NULL where no ZIP matched.
    """
    paths, report = RefreshPaths(base), f"{base}/snapshots"
    comment = market_insight_step(paths, word, property_type, n, model, client_factory, log_path)

    def apply(folder: str) -> None:
        text = read_lines(spark, folder)
        header = stored_headers(text)
        scanned = header.filter("accepted").agg(F.sum("data_lines")).first()[0]
        if not scanned:
            return
        FS.replace_table(parse(text, header).filter(market_predicate(state, word)).select(*TRACKER_NAMES), paths.table)
        table = FS.read_table_as(spark, paths.table, TRACKER_NAMES)
        day = spark.range(1).select(snapshot_date_of(F.lit(folder))).first()[0]
        comment(table, day.isoformat(), day)
        entry = insight_ledger(spark, base).filter(F.col("source_file") == day.isoformat()).agg(F.max("id")).first()[0]
        figures = table.agg(F.lit(scanned).cast("long").alias("rows_scanned"), F.count("*").alias("rows_matched"), F.min("PERIOD_BEGIN").alias("first_period"),
                            F.max("PERIOD_BEGIN").alias("last_period"))
        zips = _stats_of_table(table, property_type, n).count()
        FS.replace_partitions(figures.select("*", F.lit(zips).cast("long").alias("zips"), F.lit(entry).cast("long").alias("insight_id"),
                                             F.lit(day).alias("snapshot_date")), report, ["snapshot_date"])

    run_folders(spark, landing, base, apply)
    return read_or_empty(spark, report, REFRESH_SCHEMA).select("snapshot_date", *REFRESH_SCHEMA.fieldNames()[:-1])
