"""Structured Streaming over landed folders.

Every delivery lands in a folder of its own, in one file or many, and is complete once the folder holds
a marker file, as Spark's own writers leave one. A file stream only notes which folders have received
files; it reads none of their rows. A folder is applied once, when it is complete, so a snapshot that
lands over hours or over several runs is never applied, or commented on, in part. What was applied stands
in a small ledger, and every write is idempotent per folder, so a replayed batch or a restart from the
checkpoint writes nothing twice and opens no applied file again:

* the refresh ledger (one row per applied file) decides which snapshot is
  current: a file applies only when its date is later than every applied
  file's, so a late-landing older file never replaces a newer one;
* the insight ledger (one row per file and market) holds the ids given to
  log entries before they are appended; a restart appends any ledger entry
  the log lacks and never creates a second one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipscope.functions.expressions import snapshot_date_of
from zipscope.operators.filters import filter_market
from zipscope.sources import files as FS
from zipscope.sources.files import read_or_empty
from zipscope.sources.insight_log import read_log
from zipscope.sources.tracker import tracker_columns

APPLIED_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
])

INSIGHT_LEDGER_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("generated_at", T.TimestampType()),
    T.StructField("insights", T.StringType()),
])


FOLDER_SCHEMA = T.StructType([
    T.StructField("folder", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

#: What a stream of files knows of each; their content is never asked for.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

#: The file that says that a folder is complete.
MARKER = "_SUCCESS"


def is_complete(spark: SparkSession, folder: str, marker: str = MARKER) -> bool:
    """Whether a landed folder holds the marker file."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder, marker)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def apply_complete(spark: SparkSession, base: str, apply: Callable[[str], None], marker: str = MARKER) -> None:
    """Apply each complete folder that isn't applied yet, in the order in which they began to arrive."""
    arrived = (read_or_empty(spark, f"{base}/arrived_folders", FOLDER_SCHEMA).groupBy("folder").agg(F.min("arrived_at").alias("at"))
               .join(read_or_empty(spark, f"{base}/applied_folders", FOLDER_SCHEMA), "folder", "left_anti").orderBy("at", "folder"))
    for folder, at in arrived.collect():
        if is_complete(spark, folder, marker):
            apply(folder)
            spark.createDataFrame([(folder, at)], FOLDER_SCHEMA).write.mode("append").parquet(f"{base}/applied_folders")


def note_arrivals(base: str, apply: Callable[[str], None], marker: str = MARKER) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of a folder stream: write down the folders of new files, then apply the complete ones."""
    def batch_of_files(batch: DataFrame, batch_id: int) -> None:
        folders = batch.groupBy(F.regexp_extract("path", "^(.*)/", 1).alias("folder")).agg(F.min("modificationTime").alias("arrived_at"))
        folders.write.mode("append").parquet(f"{base}/arrived_folders")
        apply_complete(batch.sparkSession, base, apply, marker)
    return batch_of_files


def run_folders(spark: SparkSession, landing: str, base: str, apply: Callable[[str], None], marker: str = MARKER) -> None:
    """Apply every folder under ``landing`` (a path or pattern) that is complete by now, each once and over all runs.

    A folder whose marker came after its last file is found by the look that ends each run.
    """
    files = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).load(landing).select("path", "modificationTime")
    run_stream(files, note_arrivals(base, apply, marker), f"{base}/checkpoint")
    apply_complete(spark, base, apply, marker)


@dataclass
class RefreshPaths:
    """Where a refresh keeps its table and ledgers."""

    base: str

    @property
    def table(self) -> str:
        return f"{self.base}/market_table"

    @property
    def applied(self) -> str:
        return f"{self.base}/applied_files"

    @property
    def insights(self) -> str:
        return f"{self.base}/insight_ledger"

    @property
    def replies(self) -> str:
        return f"{self.base}/replies"

    @property
    def feed(self) -> str:
        return f"{self.base}/feed_csv"


def files_to_apply(landed: DataFrame, applied: DataFrame) -> list[tuple[str, dt.date]]:
    """The snapshot files of a folder that become current, in date order.

    A file applies when it has rows and is dated after every applied file and
    every earlier file of the folder; the current one applies again.
    """
    files = (landed.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
             .select("source_file", snapshot_date_of("source_file").alias("d"), "rows")
             .filter((F.col("rows") > 0) & F.col("d").isNotNull())
             .collect())
    done = {r[0] for r in applied.select("source_file").collect()}
    newest = applied.agg(F.max("snapshot_date")).first()[0]
    out = []
    for name, d, _ in sorted(files, key=lambda r: (r[1], r[0])):
        if newest is not None and (d < newest or (d == newest and name not in done)):
            continue
        out.append((name, d))
        newest = d
    return out


AfterApply = Callable[[DataFrame, str, dt.date], None]


def refresh_folder(spark: SparkSession, paths: RefreshPaths, schema: T.StructType, state: str, word: str,
                   after_apply: list[AfterApply] = ()) -> Callable[[str], None]:
    """What a market refresh does with each complete folder of snapshot rows.

    For each file in it that becomes current: replace the stored market table
    with its market rows, run the ``after_apply`` steps (each idempotent
    per file), then record the file as applied.  Doing this again for the
    current file leaves the same table, and older files do nothing.
    """
    def apply(folder: str) -> None:
        applied = read_or_empty(spark, paths.applied, APPLIED_SCHEMA)
        done = {r[0] for r in applied.select("source_file").collect()}
        landed = spark.read.schema(schema).parquet(folder)
        for name, d in files_to_apply(landed, applied):
            rows = landed.filter(F.col("source_file") == name)
            FS.replace_table(tracker_columns(filter_market(rows, state, word)), paths.table)
            for step in after_apply:
                step(rows, name, d)
            if name not in done:
                spark.createDataFrame([(name, d)], APPLIED_SCHEMA).write.mode("append").parquet(paths.applied)
    return apply


def run_stream(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str,
               name: str | None = None) -> None:
    """Process everything available now, batch by batch, then stop."""
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def logged_markets(spark: SparkSession, paths: RefreshPaths, source_file: str) -> DataFrame:
    """Markets whose commentary on a snapshot file is in the ledger already."""
    return (read_or_empty(spark, paths.insights, INSIGHT_LEDGER_SCHEMA)
            .filter(F.col("source_file") == source_file).select("market"))


def log_once(spark: SparkSession, ledger_path: str, log_path: str, source_file: str,
             replies: DataFrame, when: dt.datetime) -> None:
    """Log each (file, market) reply exactly once.

    Ids are given in the ledger first; the log then gains every ledger entry
    it lacks.  A crash between the two writes is healed by the next call,
    which finds the ledger entry and appends only the missing log row.
    """
    ledger = read_or_empty(spark, ledger_path, INSIGHT_LEDGER_SCHEMA)
    log = read_log(spark, log_path)
    have = {(r[0], r[1]) for r in ledger.filter(F.col("source_file") == source_file)
            .select("source_file", "market").collect()}
    new = [r for r in replies.select("market", "model", "insights").collect()
           if (source_file, r["market"]) not in have]
    if new:
        top = max(ledger.agg(F.max("id")).first()[0] or 0, log.agg(F.max("id")).first()[0] or 0)
        rows = [(source_file, r["market"], top + i + 1, r["model"], when, r["insights"])
                for i, r in enumerate(sorted(new, key=lambda r: (r["market"] is not None, r["market"] or "")))]
        spark.createDataFrame(rows, INSIGHT_LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)
    reconcile_log(spark, ledger_path, log_path)


def reconcile_log(spark: SparkSession, ledger_path: str, log_path: str) -> None:
    """Append to the log every ledger entry whose id it does not hold."""
    ledger = read_or_empty(spark, ledger_path, INSIGHT_LEDGER_SCHEMA)
    log_ids = read_log(spark, log_path).select("id")
    missing = ledger.join(log_ids, "id", "left_anti")
    if missing.limit(1).count():
        (missing.select("id", "generated_at", "model", "insights", "market")
         .write.mode("append").parquet(log_path))
