"""The national trend summary, kept current by computing only the series that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipscope.functions.expressions import nan_to_null
from zipscope.operators.summaries import trend_summary
from zipscope.plans.markets import type_stats
from zipscope.session import stored
from zipscope.sources.files import read_or_empty
from zipscope.streaming.snapshots import APPLIED_SCHEMA, files_to_apply, run_folders

SERIES = ["property_type", "REGION"]
FIGURES = "zip string, months long, start_price double, end_price double, pct_change double, avg_homes_sold double, avg_inventory double, changed_in date"
PRINT = "n long, low long, high long"
SUMMARY_SCHEMA = f"property_type string, REGION string, {FIGURES}, {PRINT}"


def fingerprints(rows: DataFrame) -> DataFrame:
    """For each series, a print of its periods' figures that neither row order nor other columns change.

    Each row's hash takes part by its two halves in sums, so rows held more or less often tell too. Whether
    a figure is missing is hashed with it, as a hash skips NULLs.
    """
    figures = [nan_to_null(c) for c in ("MEDIAN_SALE_PRICE", "HOMES_SOLD", "INVENTORY")]
    hashed = F.xxhash64("PERIOD_BEGIN", *(part for c in figures for part in (c.isNull(), c + F.lit(0.0))))
    placed = rows.filter("PROPERTY_TYPE IS NOT NULL AND REGION IS NOT NULL AND PERIOD_BEGIN IS NOT NULL")
    return placed.groupBy(F.col("PROPERTY_TYPE").alias("property_type"), "REGION").agg(
        F.count("*").alias("n"), F.sum(hashed.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"), F.sum(F.shiftright(hashed, 32)).alias("high"))


def update_summary(old: DataFrame, rows: DataFrame, day, n: int) -> DataFrame:
    """The summary of a new snapshot's rows, with the ``old`` figures of series that are as they were."""
    prints = stored(fingerprints(rows), "fingerprints")
    same = [*SERIES, "n", "low", "high"]
    kept = old.join(prints, same, "left_semi")
    changed = stored(prints.join(old.select(*same), same, "left_anti"), "changed-series")
    anew = rows.alias("r").join(changed.alias("c"), F.expr("r.PROPERTY_TYPE = c.property_type AND r.REGION = c.REGION"), "left_semi")
    figures = trend_summary(type_stats(anew, n, []), ["property_type"], ordered=False, keep_region=True)
    return kept.unionByName(figures.join(changed, SERIES).withColumn("changed_in", F.lit(day)))


def national_refresh_stream(spark: SparkSession, landing: str, schema: T.StructType, base: str, n: int) -> DataFrame:
    """Apply every complete snapshot folder and return the summary of the last one applied.

    ``changed_in`` is the date of the latest snapshot in which a series changed. Every snapshot's summary is
    a folder of its own, which counts once the snapshot is noted as applied; so a stop in between loses nothing.
    """
    def summary() -> DataFrame:
        last = read_or_empty(spark, f"{base}/applied_files", APPLIED_SCHEMA).agg(F.max("snapshot_date")).first()[0]
        return read_or_empty(spark, f"{base}/summary/{last}", SUMMARY_SCHEMA)

    def apply(folder: str) -> None:
        landed, applied = spark.read.schema(schema).parquet(folder), read_or_empty(spark, f"{base}/applied_files", APPLIED_SCHEMA)
        done = {r[0] for r in applied.select("source_file").collect()}
        for name, day in files_to_apply(landed, applied):
            if name not in done:
                update_summary(summary(), landed.filter(F.col("source_file") == name), day, n).write.mode("overwrite").parquet(f"{base}/summary/{day}")
                spark.createDataFrame([(name, day)], APPLIED_SCHEMA).write.mode("append").parquet(f"{base}/applied_files")

    run_folders(spark, landing, base, apply)
    return summary().drop("n", "low", "high")
