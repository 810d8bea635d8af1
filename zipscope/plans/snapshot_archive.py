"""Weekly full snapshots packed into one table that holds each unchanged row once.

Most rows of a snapshot are those of the week before. So a row is kept with the first and last date of each
run of successive snapshots that hold it equally often, and any past snapshot can be rebuilt after its file
is gone. Runs that reach the newest snapshot are open: only they, and the new file, are read when the next
one is added. Ended runs stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipscope.functions.expressions import snapshot_date_of
from zipscope.schemas import TRACKER_SCHEMA
from zipscope.session import run_dir
from zipscope.sources.files import read_or_empty
from zipscope.sources.tracker import read_table, tracker_columns

#: What makes two rows the same: every column but the publication time, which changes each week.
ROW = [f for f in TRACKER_SCHEMA if f.name != "LAST_UPDATED"]
ROW_NAMES = [f.name for f in ROW]
PACKED_SCHEMA = T.StructType([T.StructField("from_snapshot", T.DateType()), T.StructField("to_snapshot", T.DateType()),
                              T.StructField("copies", T.LongType()), *ROW])
DATES_SCHEMA = T.StructType([T.StructField("snapshot_date", T.DateType())])


def newest_packed(spark: SparkSession, base: str):
    """The date of the last snapshot added to the archive at ``base``, None before the first."""
    return read_or_empty(spark, f"{base}/snapshots", DATES_SCHEMA).agg(F.max("snapshot_date")).first()[0]


def add_snapshot(spark: SparkSession, base: str, rows: DataFrame, day) -> None:
    """Add the tracker rows of the snapshot of ``day``, which must be later than all packed before.

    Open runs and new rows meet in one grouping, whose result is written once, as the open runs of ``day``; those
    that ended before it lie among them and are then copied to a folder of their own. A run stopped before its
    last step can simply run again: it writes the same folders, and they count once the date is noted.
    """
    last = newest_packed(spark, base)
    if last is not None and day <= last:
        raise ValueError(f"the snapshot of {day} is not later than that of {last}")
    new = tracker_columns(rows).select(F.lit(None).cast("date").alias("began"), F.lit(None).cast("long").alias("held"), F.lit(1).alias("now"), *ROW_NAMES)
    runs = open_runs(spark, base, last) if last else spark.createDataFrame([], PACKED_SCHEMA)
    runs = runs.select(F.col("from_snapshot").alias("began"), F.col("copies").alias("held"), F.lit(0).alias("now"), *ROW_NAMES)
    both = runs.unionByName(new).groupBy(*ROW_NAMES).agg(F.max("began").alias("began"), F.max("held").alias("held"), F.sum("now").alias("now"))
    # A row held more or less often than before ends one run and starts another, so each row is asked for both.
    is_open, goes_on = F.col("is_open"), F.col("held").eqNullSafe(F.col("now"))
    packed = (both.withColumn("is_open", F.explode(F.array(F.lit(False), F.lit(True))))
              .filter(F.when(is_open, F.col("now") > 0).otherwise(F.col("held") != F.col("now")))
              .select(F.when(is_open & ~goes_on, F.lit(day)).otherwise(F.col("began")).alias("from_snapshot"),
                      F.when(is_open, F.lit(day)).otherwise(F.lit(last).cast("date")).alias("to_snapshot"),
                      F.when(is_open, F.col("now")).otherwise(F.col("held")).alias("copies"), *ROW_NAMES))
    packed.write.mode("overwrite").parquet(f"{base}/open/{day}")
    ended = spark.read.schema(PACKED_SCHEMA).parquet(f"{base}/open/{day}").filter(F.col("to_snapshot") < F.lit(day))
    ended.write.mode("overwrite").parquet(f"{base}/ended/{day}")
    spark.createDataFrame([(day,)], DATES_SCHEMA).write.mode("append").parquet(f"{base}/snapshots")


def open_runs(spark: SparkSession, base: str, day) -> DataFrame:
    """The runs that reach ``day``, as they were written when its snapshot was added."""
    return spark.read.schema(PACKED_SCHEMA).parquet(f"{base}/open/{day}").filter(F.col("to_snapshot") == F.lit(day))


def read_packed(spark: SparkSession, base: str) -> DataFrame:
    """The whole archive: the runs that ended and those still open."""
    days = sorted(r[0] for r in read_or_empty(spark, f"{base}/snapshots", DATES_SCHEMA).collect())
    if not days:
        return spark.createDataFrame([], PACKED_SCHEMA)
    return spark.read.schema(PACKED_SCHEMA).parquet(*(f"{base}/ended/{day}" for day in days)).unionByName(open_runs(spark, base, days[-1]))


def snapshot_of(packed: DataFrame, day) -> DataFrame:
    """The rows of one past snapshot, each as often as it held them."""
    held = packed.filter((F.col("from_snapshot") <= F.lit(day)) & (F.col("to_snapshot") >= F.lit(day)))
    return held.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*ROW_NAMES)


def pack_snapshots(spark: SparkSession, base: str, tracker: DataFrame) -> DataFrame:
    """Add every snapshot of a tracker table that is later than those in the archive, by date; the whole archive after."""
    dated = tracker.select("source_file", snapshot_date_of("source_file").alias("day")).distinct().filter("day IS NOT NULL").collect()
    last = newest_packed(spark, base)
    for day in sorted({r.day for r in dated if last is None or r.day > last}):
        add_snapshot(spark, base, tracker.filter(F.col("source_file").isin([r.source_file for r in dated if r.day == day])), day)
    return read_packed(spark, base)


def pack_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all landed snapshots into a new archive."""
    return pack_snapshots(spark, run_dir(spark, "snapshot-archive"), read_table(spark, data_dir, "zip_tracker"))
