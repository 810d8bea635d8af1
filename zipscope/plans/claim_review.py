"""A check of logged commentary before it is shown: the percentages it claims for ZIPs beside the data's own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipscope.operators.insights import LINE_BREAK, ZIP_TOKEN
from zipscope.operators.summaries import trend_summary, window_stats
from zipscope.operators.windows import last_n_rows, window_input
from zipscope.plans.markets import watchlist_rows
from zipscope.schemas import DEFAULT_PROPERTY_TYPE, DEFAULT_STATE, DEFAULT_WINDOW, DEFAULT_WORD
from zipscope.session import stored
from zipscope.sources.insight_log import read_log
from zipscope.sources.tracker import read_table

#: A percentage: a plain number right before a percent sign that isn't the tail of a longer number or word.
PERCENTAGE = r"(?<![\p{L}\p{Nd}.,])([0-9]+(?:\.[0-9]+)?)%"


def percent_claims(log: DataFrame) -> DataFrame:
    """Lines of log entries that name one ZIP and one percentage: ``id, market, generated_at, line, token, claimed_pct``."""
    lines = log.select("id", "market", "generated_at", F.posexplode(F.split("insights", LINE_BREAK)).alias("place", "said"))
    found = lines.select("*", F.array_distinct(F.regexp_extract_all("said", F.lit(ZIP_TOKEN), 1)).alias("tokens"),
                         F.regexp_extract_all("said", F.lit(PERCENTAGE), 1).alias("claims"))
    return found.filter((F.size("tokens") == 1) & (F.size("claims") == 1)).select(
        "id", "market", "generated_at", (F.col("place") + 1).alias("line"), F.col("tokens")[0].alias("token"), F.col("claims")[0].cast("double").alias("claimed_pct"))


def newest_at_hand(claims: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``source_file``: the latest-dated of the ``files`` that had landed when the entry was written.

    The files are one row for each weekly landing. Sorted by landing, each stands for the time until a
    later-dated one lands, so the entries look their file up without a join.
    """
    reigns, best = [], None
    for r in files.select("landed_at", "snapshot_date", "file_name", F.unix_micros("landed_at").alias("at")).orderBy("at").collect():
        if best is None or (r.snapshot_date, r.file_name) > best:
            best = r.snapshot_date, r.file_name
            reigns.append((r.at, r.file_name))
    if not reigns:
        return claims.withColumn("source_file", F.lit(None).cast("string"))
    landed = F.array(*(F.struct(F.lit(at).alias("at"), F.lit(name).alias("name")) for at, name in reigns))
    return claims.withColumn("source_file", F.array_max(F.filter(landed, lambda r: r["at"] <= F.unix_micros("generated_at")))["name"])


def changes_per_file(tracker: DataFrame, watchlist: DataFrame) -> DataFrame:
    """``source_file, market, token, actual_pct``: each market's ZIP changes as every snapshot file alone gives them.

    Of several regions that show the same ZIP the greatest change counts.
    """
    keys = ["source_file", "market"]
    tagged = watchlist_rows(tracker, watchlist).withColumnRenamed("_w_rows", "window_rows")
    most = watchlist.agg(F.max("window_rows")).first()[0] or 0
    window = last_n_rows(window_input(tagged, F.col("_w_type"), [*keys, "window_rows"]), "window_rows", keys, n_bound=most)
    summary = trend_summary(window_stats(window, keys), keys, ordered=False)
    return summary.groupBy(*keys, F.col("zip").alias("token")).agg(F.max("pct_change").alias("actual_pct"))


def review_claims(log: DataFrame, tracker: DataFrame, files: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every percentage that watched markets' commentary claims for a ZIP, with the ZIP's change in the data then at hand.

    ``claimed_pct`` has no sign, as the text gives it in words. ``actual_pct`` is NULL if that file's summary
    lacks the ZIP or gives it no change. Entries without a market are about the default one.
    """
    default = log.sparkSession.createDataFrame([(None, DEFAULT_STATE, DEFAULT_WORD, DEFAULT_PROPERTY_TYPE, DEFAULT_WINDOW)],
                                               "market string, state_code string, metro_word string, property_type string, window_rows int")
    markets = watchlist.select(default.columns).unionByName(default)
    known = log.alias("l").join(markets.select("market").distinct().alias("m"), F.expr("l.market <=> m.market"), "left_semi")
    with_rows = files.join(tracker.select(F.col("source_file").alias("file_name")).distinct(), "file_name", "left_semi")
    claims = stored(newest_at_hand(percent_claims(known), with_rows), "claims")
    used = [r[0] for r in claims.select("source_file").distinct().collect()]
    changes = changes_per_file(tracker.filter(F.col("source_file").isin(used)), markets)
    same = F.expr("c.source_file = a.source_file AND c.market <=> a.market AND c.token = a.token")
    return claims.alias("c").join(changes.alias("a"), same, "left").select("c.id", "c.line", "c.token", "c.claimed_pct", "c.source_file", "a.actual_pct")


def insight_percent_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review the whole insight log."""
    return review_claims(read_log(spark, f"{data_dir.rstrip('/')}/insight_log.parquet"),
                         *(read_table(spark, data_dir, name) for name in ("zip_tracker", "tracker_files", "market_watchlist")))
