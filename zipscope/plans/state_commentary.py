"""Commentary on every state of the national snapshot, in prompts that a small local model can take."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipscope.functions.csv_text import csv_line, summary_order
from zipscope.operators.commentary import PROMPT_TEMPLATE, TextClient, WAVE_SCHEMA, default_client, reply_in_waves
from zipscope.operators.summaries import trend_summary, window_stats
from zipscope.operators.windows import last_n_rows, window_input
from zipscope.plans.commentary_jobs import GenerationError
from zipscope.schemas import DEFAULT_MODEL, DEFAULT_PROPERTY_TYPE, DEFAULT_WINDOW, SUMMARY_COLUMNS
from zipscope.session import run_dir, stored
from zipscope.sources.tracker import newest_snapshot, read_table

HEADER = ",".join(SUMMARY_COLUMNS) + "\n"


def cut_tables(lines: pd.DataFrame, limit: int) -> pd.DataFrame:
    """One group's ordered CSV lines as tables of at most ``limit`` characters, or of a single line if that is longer."""
    tables = []
    for line in lines.sort_values("place")["line"]:
        if not tables or len(tables[-1][0]) + len(line) > limit:
            tables.append([HEADER, 0])
        tables[-1][0] += line
        tables[-1][1] += 1
    return pd.DataFrame([(lines["state_code"].iloc[0], k, zips, text) for k, (text, zips) in enumerate(tables, 1)],
                        columns=["state_code", "part", "zips", "table_text"])


def state_tables(rows: DataFrame, property_type: str, n: int, limit: int) -> DataFrame:
    """``state_code, part, zips, table_text``: every state's trend summary, cut in order into tables of limited size.

    A state's summary has a line for each of its ZIPs, so one task can cut it.
    """
    keys = ["state_code"]
    named = rows.filter("STATE_CODE IS NOT NULL").withColumnRenamed("STATE_CODE", "state_code")
    summary = trend_summary(window_stats(last_n_rows(window_input(named, property_type, keys), n, keys), keys), keys, ordered=False, keep_region=True)
    place = F.struct(*(key.alias(f"k{i}") for i, key in enumerate(summary_order())))
    lines = summary.select("state_code", place.alias("order"), F.concat(csv_line(summary, SUMMARY_COLUMNS), F.lit("\n")).alias("line"))
    ranked = (lines.groupBy("state_code").agg(F.array_sort(F.collect_list(F.struct("order", "line"))).alias("lines"))
              .select("state_code", F.posexplode("lines").alias("place", "l")).select("state_code", "place", "l.line"))
    return ranked.groupBy("state_code").applyInPandas(lambda x: cut_tables(x, limit), "state_code string, part int, zips long, table_text string")


def comment_on_states(rows: DataFrame, property_type: str, n: int, limit: int, model: str, client_factory: Callable[[], TextClient], path: str) -> DataFrame:
    """The tables of every state, each with a model's reply; replies are kept at ``path`` while the run goes on.

    A later run with the same ``path`` asks only for replies that are missing there. Raises
    :class:`GenerationError` if calls failed, after all others were stored.
    """
    template = PROMPT_TEMPLATE.replace("Metro area", "State")
    prompt = F.format_string(template, F.lit(n), F.col("zips"), F.col("state_code"), F.lit(property_type), F.col("table_text"))
    tables = stored(state_tables(rows, property_type, n, limit).withColumn("prompt", prompt), "state-tables")
    failed = reply_in_waves(tables, model, client_factory, path)
    if failed:
        raise GenerationError(f"{failed} model calls failed; the other replies are kept at {path}")
    replies = rows.sparkSession.read.schema(WAVE_SCHEMA).parquet(path).filter("error IS NULL").dropDuplicates(["prompt"])
    return tables.join(replies, "prompt").select("state_code", "part", "zips", "table_text", "model", "insights")


def state_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment on every state of the newest snapshot, in tables of up to 1,000 characters."""
    return comment_on_states(newest_snapshot(read_table(spark, data_dir, "zip_tracker")), DEFAULT_PROPERTY_TYPE, DEFAULT_WINDOW, 1000,
                             DEFAULT_MODEL, default_client, f"{run_dir(spark, 'state-insights')}/replies")
