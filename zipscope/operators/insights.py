"""Reading the insight log: newest entries, activity, rule checks and text checks.

The log is append-only and grows by one row per market and run.  Every
operator here is a keyed aggregate, a keyed window or a top-k, so none of
them needs the whole log in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipscope.functions.expressions import is_blank, utc_iso_text
from zipscope.operators.ordered import prior_max

def entry_order():
    """Newest entry first: the later time, then the higher id."""
    return F.struct(F.col("generated_at"), F.col("id"))

# A finding line: optional white space, then '-', '*' or a bullet (U+2022)
# and white space, or digits with '.' or ')' and white space.
FINDING_LINE = r"^\s*(?:[-*\x{2022}]|[0-9]+[.)])\s"
LINE_BREAK = r"\r\n|\r|\n"

# Five ASCII digits touching no other letter, digit or decimal point; a full stop may follow.
ZIP_TOKEN = r"(?<![\p{L}\p{Nd}.])([0-9]{5})(?!\p{L}|\p{Nd}|\.\p{Nd})"


def latest_insight(log: DataFrame) -> DataFrame:
    """The entry with the latest time, ties to the highest id; no row for an empty log.

    Planned as a top-1 (``TakeOrderedAndProject``): each task keeps its own
    best row and only those meet.
    """
    return (log.orderBy(F.col("generated_at").desc(), F.col("id").desc())
            .limit(1).select("id", "generated_at", "insights"))


def latest_per_market(log: DataFrame) -> DataFrame:
    """Each named market's newest entry; entries with no market are skipped."""
    best = F.max_by(F.struct("id", "generated_at", "insights"), entry_order())
    return (log.filter(F.col("market").isNotNull())
            .groupBy("market").agg(best.alias("_e"))
            .select("market", "_e.id", "_e.generated_at", "_e.insights"))


def latest_as_text(latest: DataFrame) -> DataFrame:
    """The feed's two insight columns: UTC time text and the verbatim text."""
    return latest.select(utc_iso_text("generated_at").alias("insights_generated_at"),
                         F.col("insights").alias("latest_insights"))


def log_activity(log: DataFrame) -> DataFrame:
    """Per (market, model): entries, blank entries, first and last time, largest id."""
    return log.groupBy("market", "model").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.coalesce(is_blank("insights"), F.lit(False))).alias("blank"),
        F.min("generated_at").alias("first_at"),
        F.max("generated_at").alias("last_at"),
        F.max("id").alias("max_id"),
    )


def log_check(log: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Log rows breaking a rule, with one flag per rule; clean rows are left out.

    ``id_out_of_order``: an entry with a smaller id has a later time, found
    by a running maximum of times in id order.  ``tied_time``: another entry
    has the same time.  ``unknown_market``: a market name not watched.
    """
    known = watchlist.select(F.col("market").alias("_known")).distinct()
    earlier_max = prior_max(log, "id", "generated_at", "_earlier_max")
    tied = Window.partitionBy("generated_at")
    flagged = (earlier_max
               .withColumn("_same_time", F.count(F.lit(1)).over(tied))
               .join(known, F.col("market") == F.col("_known"), "left"))
    out = flagged.select(
        "id", "generated_at", "market",
        (F.col("generated_at").isNull() | F.col("model").isNull() | F.col("insights").isNull())
        .alias("missing_field"),
        F.coalesce(is_blank("insights"), F.lit(False)).alias("blank"),
        F.coalesce(F.col("_earlier_max") > F.col("generated_at"), F.lit(False)).alias("id_out_of_order"),
        (F.col("generated_at").isNotNull() & (F.col("_same_time") > 1)).alias("tied_time"),
        (F.col("market").isNotNull() & F.col("_known").isNull()).alias("unknown_market"),
    )
    return out.filter(F.col("missing_field") | F.col("blank") | F.col("id_out_of_order")
                      | F.col("tied_time") | F.col("unknown_market"))


def finding_counts(log: DataFrame) -> DataFrame:
    """Per entry: finding lines, characters and whether 3 or 4 findings were given."""
    lines = F.split(F.coalesce(F.col("insights"), F.lit("")), LINE_BREAK)
    findings = F.size(F.filter(lines, lambda line: line.rlike(FINDING_LINE))).cast("int")
    return log.select(
        "id",
        findings.alias("findings"),
        F.coalesce(F.char_length("insights"), F.lit(0)).cast("int").alias("chars"),
        findings.between(3, 4).alias("in_range"),
    )


def zip_mentions(log: DataFrame, watchlist: DataFrame, summary: DataFrame) -> DataFrame:
    """(entry, five-digit token) pairs for watched markets' entries, and whether the
    token is one of the market's summary ZIPs.

    ``summary`` has (market, zip) rows; it is reduced to distinct pairs and
    joined on both columns, so each market's ZIPs only meet that market's
    tokens.
    """
    known = watchlist.select(F.col("market").alias("_known")).distinct()
    entries = log.filter(F.col("market").isNotNull()).join(
        known, F.col("market") == F.col("_known"), "left_semi")
    tokens = entries.select(
        "id", "market",
        F.explode(F.array_distinct(F.regexp_extract_all("insights", F.lit(ZIP_TOKEN), 1))).alias("token"))
    zips = summary.select("market", F.col("zip").alias("token")).distinct().withColumn("_hit", F.lit(True))
    return (tokens.join(zips, ["market", "token"], "left")
            .select("id", "market", "token", F.coalesce("_hit", F.lit(False)).alias("in_summary")))
