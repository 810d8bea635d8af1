"""The merged tracker history, kept current file by file.

Each merge writes a new version of the history table and records the files
it took in a ledger.  Files already in the ledger are skipped, so merging
the same files again changes nothing; a merge never rewrites the version
it reads from.  Every attempt writes a folder of its own and counts only once
the ledger names it, so a merge that was stopped can simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipscope.functions.expressions import nan_to_null, snapshot_date_of
from zipscope.operators.snapshots import merge_dated
from zipscope.schemas import DOUBLE_COLUMNS, TRACKER_NAMES
from zipscope.sources.files import read_or_empty

LEDGER_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("version", T.LongType()),
    T.StructField("folder", T.StringType()),
])


def current_version(spark: SparkSession, base: str) -> tuple[int, str | None]:
    """The number and folder of the newest version in the ledger; (0, None) before the first merge."""
    ledger = read_or_empty(spark, f"{base}/merged_files", LEDGER_SCHEMA)
    return tuple(ledger.agg(F.max("version"), F.max_by("folder", "version")).first()) if not ledger.isEmpty() else (0, None)


def read_history(spark: SparkSession, base: str) -> DataFrame | None:
    folder = current_version(spark, base)[1]
    return spark.read.parquet(f"{base}/history/{folder}") if folder else None


def merge_files(spark: SparkSession, base: str, tracker: DataFrame) -> DataFrame:
    """Merge the files of ``tracker`` not yet merged into the history at ``base``.

    Returns the current history.  The new files' names come from one
    distinct pass (one row per file) and become a filter pushed into the
    scan; the history and the new rows meet in one keyed aggregate.
    """
    ledger = read_or_empty(spark, f"{base}/merged_files", LEDGER_SCHEMA)
    files = tracker.select("source_file").distinct()
    new_files = files.join(ledger.select("source_file"), "source_file", "left_anti")
    names = [r[0] for r in new_files.collect()]
    version = current_version(spark, base)[0] + 1
    if not names:
        return read_history(spark, base)
    rows = tracker.filter(F.col("source_file").isin(names)).filter(
        F.col("REGION").isNotNull() & F.col("PROPERTY_TYPE").isNotNull() & F.col("PERIOD_BEGIN").isNotNull())
    dated = rows.select(snapshot_date_of("source_file").alias("snapshot_date"),
                        *[nan_to_null(c).alias(c) if c in DOUBLE_COLUMNS else F.col(c) for c in TRACKER_NAMES])
    old = read_history(spark, base)
    merged = merge_dated(dated if old is None else old.unionByName(dated))
    folder = f"v{version}-{uuid.uuid4().hex[:12]}"
    merged.write.mode("errorifexists").parquet(f"{base}/history/{folder}")
    spark.createDataFrame([(n, None, version, folder) for n in names], LEDGER_SCHEMA) \
        .withColumn("snapshot_date", snapshot_date_of("source_file")) \
        .write.mode("append").parquet(f"{base}/merged_files")
    return read_history(spark, base)
