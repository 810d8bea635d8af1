"""The landed tracker table: reading it and choosing its newest snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipscope.functions.expressions import nan_to_null, snapshot_date_of
from zipscope.schemas import DOUBLE_COLUMNS, TRACKER_NAMES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tracker_columns(df: DataFrame, *leading: str, keep_nan: bool = False) -> DataFrame:
    """The 23 tracker columns by name (after any ``leading`` ones), NaN as NULL."""
    cols = [F.col(c) for c in leading]
    for name in TRACKER_NAMES:
        if name in DOUBLE_COLUMNS and not keep_nan:
            cols.append(nan_to_null(name).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def snapshot_files(df: DataFrame, path_col: str = "source_file") -> list[tuple[str, object]]:
    """Every snapshot file named in the table with its date, newest first.

    One entry per landed file, so the list is bounded by the number of
    weekly landings, never by the rows.
    """
    rows = (df.select(path_col).distinct()
            .select(path_col, snapshot_date_of(path_col).alias("d"))
            .collect())
    return sorted(((r[0], r[1]) for r in rows), key=lambda r: (r[1] is not None, r[1]), reverse=True)


def newest_snapshot_names(df: DataFrame, path_col: str = "source_file") -> list[str]:
    """The file names carrying the latest snapshot date in their path."""
    files = [f for f in snapshot_files(df, path_col) if f[1] is not None]
    if not files:
        return []
    newest = files[0][1]
    return [name for name, d in files if d == newest]


def newest_snapshot(df: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Rows of the newest snapshot file, chosen by the date in its name.

    The choice becomes an ``IN`` filter on the file column, which reaches the
    Parquet scan as a pushed filter.
    """
    return df.filter(F.col(path_col).isin(newest_snapshot_names(df, path_col)))
