"""Writing and reading the jobs' stored tables and CSV exports.

Stored tables are Parquet.  A full replace overwrites the folder; a partial
replace (one market, one landed file) uses dynamic partition overwrite so
only the partitions present in the new rows change.  CSV exports are
written so that text survives a read-back: quotes doubled, white space kept,
NULL as an empty field, and doubles spelled as plain decimals.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from zipscope.functions.expressions import plain_decimal_text

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def as_csv_text(df: DataFrame) -> DataFrame:
    """Doubles as plain decimal text; other columns unchanged."""
    return df.select(*[plain_decimal_text(f.name).alias(f.name)
                       if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
                       for f in df.schema.fields])


def write_single_csv(df: DataFrame, path: str, order: Sequence[str] = ()) -> str:
    """Replace ``path`` with a folder holding exactly one CSV part file.

    The rows move to one task through a shuffle (``repartition(1)``), so
    the scan and every step before stay parallel; only the final, small
    export is written by one task.  An empty frame still writes its header.
    """
    out = as_csv_text(df).repartition(1)
    if order:
        out = out.sortWithinPartitions(*order)
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def write_csv_per_key(df: DataFrame, path: str, key: str, order: Sequence[str] = ()) -> str:
    """One CSV file per value of ``key``, in ``key=value`` folders.

    Rows are shuffled by the key, so each key's rows land in one task and
    one file; different keys are written in parallel.
    """
    out = as_csv_text(df).repartition(F.col(key))
    out = out.sortWithinPartitions(key, *order)
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).partitionBy(key).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export by header name and type it with ``schema``.

    Every column is read as text first, then selected by name and cast,
    because a CSV schema binds by position.  A missing column is an error.
    """
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.DateType):
            cols.append(F.try_to_date(c, "yyyy-MM-dd").alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(c.alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the whole table at ``path``."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions that ``df`` holds rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def empty_partitions(stored: DataFrame) -> None:
    """Replace the partitions that these rows of a stored table lie in by empty ones.

    The rows, read from the table and at most filtered, tell their own folders,
    so any partition value works.
    """
    spark = stored.sparkSession
    files = stored.select(F.col("_metadata.file_path").alias("path")).distinct()
    folders = files.select(F.regexp_extract("path", "^(.*)/", 1)).distinct().collect()
    for (folder,) in folders:
        names = {part.partition("=")[0] for part in folder.split("/") if "=" in part}
        columns = T.StructType([f for f in stored.schema if f.name not in names])
        spark.createDataFrame([], columns).write.mode("overwrite").parquet(unquote(folder))


def read_table_as(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """A stored table with its columns back in ``columns`` order.

    Partition columns come back last when read; reselecting restores the
    order the table was written in.
    """
    return spark.read.parquet(path).select(*columns)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table read with ``schema``, or an empty one when it is absent."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise
