"""Commentary and dashboard jobs: summary text, prompts, generation, log, feeds.

Library functions take DataFrames, paths and a client factory; the
``(spark, data_dir)`` jobs at the bottom wire them to the input tables with
the default parameters and write under the session's shared folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipscope.functions.csv_text import csv_table_text, summary_order
from zipscope.functions.expressions import utc_iso_text
from zipscope.operators import commentary as C
from zipscope.operators import insights as I
from zipscope.operators import markets_report as MR
from zipscope.operators import summaries as S
from zipscope.plans.markets import market_stats, watchlist_stats
from zipscope.schemas import (DEFAULT_MODEL as MODEL, DEFAULT_PROPERTY_TYPE as TYPE,
                              DEFAULT_STATE as STATE, DEFAULT_WINDOW as N, DEFAULT_WORD as WORD,
                              SUMMARY_COLUMNS)
from zipscope.session import run_dir, stored
from zipscope.sources import files as FS
from zipscope.sources.insight_log import append_entries, read_log
from zipscope.sources.tracker import newest_snapshot, read_table


class GenerationError(RuntimeError):
    """A model call failed and the job was told not to keep failures."""


def summary_text(stats: DataFrame, keys: list[str] = ()) -> DataFrame:
    """The trend summary of each key group as CSV table text, with its row count."""
    summary = S.trend_summary(stats, list(keys), ordered=False, keep_region=True)
    return csv_table_text(summary, SUMMARY_COLUMNS, summary_order(), list(keys))


def store_replies(prompt_rows: DataFrame, model: str, client_factory: Callable[[], C.TextClient],
                  path: str, keep_errors: bool = False) -> DataFrame:
    """Generate one reply per prompt, store the replies at ``path`` and return them.

    The replies are written once, so the model is called once per prompt;
    every later step reads the stored table.  Without ``keep_errors`` a
    failed call fails the job after the store, telling how many failed and
    where the replies are.
    """
    C.generate(prompt_rows, model, client_factory).write.mode("overwrite").parquet(path)
    replies = prompt_rows.sparkSession.read.parquet(path)
    if not keep_errors:
        failed, market, error = replies.filter("error IS NOT NULL").agg(F.count("*"), F.first("market"), F.first("error")).first()
        if failed:
            raise GenerationError(f"{failed} model calls failed, among them that for {market}: {error}; all replies and errors are at {path}")
    return replies


def log_replies(spark: SparkSession, log_path: str, replies: DataFrame, run_time=None) -> DataFrame:
    """Append stored replies to the log, all or nothing; return the new log rows."""
    if replies.filter(F.col("insights").isNull()).limit(1).count():
        raise GenerationError("a reply is missing; nothing was logged")
    when = run_time or dt.datetime.now(dt.timezone.utc)
    return append_entries(spark, log_path, replies.select("market", "model", "insights"), when)


def single_market_insight(spark: SparkSession, stats: DataFrame, word: str, property_type: str,
                          n: int, model: str, client_factory, log_path: str, work_dir: str,
                          run_time=None) -> DataFrame:
    """Summarise one market, ask for findings once and append the reply to the log.

    Fails without logging when the summary is empty or the call fails.
    """
    table = summary_text(stats).select("*", F.lit(word).alias("metro_word"),
                                       F.lit(property_type).alias("property_type"),
                                       F.lit(n).alias("window_rows"))
    prompt = C.prompts(table, []).select(F.lit(None).cast("string").alias("market"), "prompt")
    if prompt.isEmpty():
        raise ValueError("the market summary is empty; nothing to comment on")
    replies = store_replies(prompt, model, client_factory, f"{work_dir}/replies")
    logged = log_replies(spark, log_path, replies, run_time)
    return logged.select("id", "generated_at", "model", "insights")


def feed(snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """The ZIP snapshot with the newest insight's time text and text on every row.

    ``latest`` is the log's top-1 entry: at most one row, read to the
    driver and added as two literals, so no join is needed.
    """
    row = I.latest_as_text(latest).first()
    at, text = (row[0], row[1]) if row else (None, None)
    return snapshot.select("*", F.lit(at).cast("string").alias("insights_generated_at"),
                           F.lit(text).cast("string").alias("latest_insights"))


def market_feed(stats: DataFrame, log: DataFrame, path: str | None) -> DataFrame:
    """One market's dashboard feed, written as one ordered CSV when ``path`` is given."""
    if stats.isEmpty():
        raise ValueError("the market window has no rows; no feed is written")
    out = feed(S.zip_snapshot(stats, ordered=False), I.latest_insight(log)).orderBy("zip_code")
    if path:
        FS.write_single_csv(out, path, order=["zip_code"])
    return out


def watchlist_feed(stats: DataFrame, log: DataFrame, path: str | None) -> DataFrame:
    """Every watched market's feed, each row with its own market's newest insight.

    The per-market newest entries are one row per market.  Written as one CSV per market when ``path`` is given.
    """
    latest = _latest_text_per_market(log)
    snap = S.zip_snapshot(stats, ["market"], ordered=False)
    out = snap.join(latest, "market", "left")
    if path:
        FS.write_csv_per_key(out, path, "market", order=["zip_code"])
    return out.orderBy("market", "zip_code")


def _latest_text_per_market(log: DataFrame) -> DataFrame:
    return I.latest_per_market(log).select(
        "market", utc_iso_text("generated_at").alias("insights_generated_at"),
        F.col("insights").alias("latest_insights"))


# ---- jobs over a data folder -------------------------------------------------

def _newest(spark: SparkSession, data_dir: str) -> DataFrame:
    return newest_snapshot(read_table(spark, data_dir, "zip_tracker"))


def _watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_watchlist")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, f"{data_dir.rstrip('/')}/insight_log.parquet")


def _copied_log(spark: SparkSession, data_dir: str, base: str) -> str:
    """A working copy of the input log, so appends never touch the input."""
    path = f"{base}/insight_log"
    _log(spark, data_dir).write.mode("overwrite").parquet(path)
    return path


def summary_csv_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_text(market_stats(_newest(spark, data_dir), STATE, WORD, TYPE, N))


def market_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One prompt per watched market with a non-empty summary."""
    wl = _watchlist(spark, data_dir)
    tables = summary_text(watchlist_stats(_newest(spark, data_dir), wl), ["market"])
    params = wl.select("market", "metro_word", "property_type", "window_rows")
    return C.prompts(tables.join(params, "market", "inner"), ["market"])


def generate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market prompt answered once by the offline table-digest client."""
    return store_replies(market_prompts(spark, data_dir), MODEL, C.default_client,
                         f"{run_dir(spark, 'replies')}/replies")


def market_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "insights")
    stats = market_stats(_newest(spark, data_dir), STATE, WORD, TYPE, N)
    return single_market_insight(spark, stats, WORD, TYPE, N, MODEL, C.default_client,
                                 _copied_log(spark, data_dir, base), base)


def watchlist_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One logged commentary per watched market, all appended or none."""
    base = run_dir(spark, "watchlist-insights")
    replies = store_replies(market_prompts(spark, data_dir), MODEL, C.default_client, f"{base}/replies")
    logged = log_replies(spark, _copied_log(spark, data_dir, base), replies)
    return logged.select("market", "id", "generated_at", "model", "insights")


def dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = stored(market_stats(_newest(spark, data_dir), STATE, WORD, TYPE, N), "market-stats")
    return market_feed(stats, _log(spark, data_dir), f"{run_dir(spark, 'feed')}/csv")


def watchlist_dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = watchlist_stats(_newest(spark, data_dir), _watchlist(spark, data_dir))
    return watchlist_feed(stats, _log(spark, data_dir), f"{run_dir(spark, 'feeds')}/csv")


def dashboard_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per watched market, with its newest logged insight time."""
    stats = watchlist_stats(_newest(spark, data_dir), _watchlist(spark, data_dir))
    kpis = MR.kpi_summary(stats, ["market"])
    latest = _latest_text_per_market(_log(spark, data_dir)).select("market", "insights_generated_at")
    return kpis.join(latest, "market", "left")
