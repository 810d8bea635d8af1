"""The append-only insight log: reading it (absent reads as empty) and appending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from zipscope.schemas import INSIGHT_LOG_SCHEMA

LOG_COLUMNS = [f.name for f in INSIGHT_LOG_SCHEMA.fields]


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The log at ``path`` with its five columns; an absent log is an empty one.

    A log written before markets were tracked has no ``market`` column; it
    reads as NULL.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], INSIGHT_LOG_SCHEMA)
        raise
    cols = [F.col(f.name).cast(f.dataType) if f.name in df.columns
            else F.lit(None).cast(f.dataType).alias(f.name) for f in INSIGHT_LOG_SCHEMA.fields]
    return df.select(*cols)


def next_ids(existing: DataFrame) -> int:
    """The largest id in the log, 0 for an empty log."""
    return existing.agg(F.max("id")).first()[0] or 0


def append_entries(spark: SparkSession, path: str, entries: DataFrame, generated_at) -> DataFrame:
    """Append entries (market, model, insights) to the log at ``path`` and return them.

    Every entry gets the same run time and a new id above every id in the
    log, in market order; an absent log is created.  An entry with a NULL
    model or text fails the whole append before anything is written.  Ids
    assume one writer at a time.
    """
    if entries.filter(F.col("model").isNull() | F.col("insights").isNull()).limit(1).count():
        raise ValueError("an insight log entry needs a model and a text")
    base = next_ids(read_log(spark, path))
    order = Window.orderBy(F.col("market").asc_nulls_first(), F.col("model"), F.col("insights"))
    rows = entries.select(
        (F.lit(base) + F.row_number().over(order)).cast("long").alias("id"),
        F.lit(generated_at).cast("timestamp").alias("generated_at"),
        F.col("model"), F.col("insights"), F.col("market").cast("string"),
    )
    rows.write.mode("append").parquet(path)
    return read_log(spark, path).filter(F.col("id") > F.lit(base))
