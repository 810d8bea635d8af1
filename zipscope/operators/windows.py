"""Each ZIP's newest N rows: the recency rank and the last-N window.

N counts rows, not months: a gapped or long-inactive series keeps its N
newest rows however old, and a short one keeps all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zipscope.functions.expressions import nan_to_null
from zipscope.schemas import WINDOW_COLUMNS

# Newest period first; rows tied on the period go to the higher price, then
# more sales, then more inventory, NULLs last, so the order is the same on
# any input order and partitioning.
def recency_order() -> list[Column]:
    return [
        F.col("PERIOD_BEGIN").desc(),
        F.col("MEDIAN_SALE_PRICE").desc_nulls_last(),
        F.col("HOMES_SOLD").desc_nulls_last(),
        F.col("INVENTORY").desc_nulls_last(),
    ]


def window_input(df: DataFrame, property_type: str | Column | None,
                 keys: Sequence[str] = (), type_col: str = "PROPERTY_TYPE") -> DataFrame:
    """Rows the window ranks: one property type (exact text), dated, with a region.

    Only ``keys`` and the five window columns are kept, NaN read as NULL.
    ``property_type`` may be a column, as when every market has its own.
    ``None`` keeps every type.
    """
    cond = F.col("REGION").isNotNull() & F.col("PERIOD_BEGIN").isNotNull()
    if property_type is not None:
        pt = property_type if isinstance(property_type, Column) else F.lit(property_type)
        cond = cond & (F.col(type_col) == pt)
    return df.filter(cond).select(
        *[F.col(k) for k in keys],
        F.col("REGION"),
        F.col("PERIOD_BEGIN"),
        nan_to_null("MEDIAN_SALE_PRICE").alias("MEDIAN_SALE_PRICE"),
        nan_to_null("HOMES_SOLD").alias("HOMES_SOLD"),
        nan_to_null("INVENTORY").alias("INVENTORY"),
    )


def recency_rank(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``rn``: 1, 2, 3 ... per (keys, REGION) from the newest period back."""
    w = Window.partitionBy(*keys, "REGION").orderBy(*recency_order())
    return df.withColumn("rn", F.row_number().over(w))


def last_n_rows(df: DataFrame, n: int | str, keys: Sequence[str] = (),
                n_bound: int | None = None) -> DataFrame:
    """The ranked window: each (keys, REGION)'s ``n`` newest rows with their ``rn``.

    ``n`` is a number or the name of a column holding each group's N.  With
    a literal bound Spark plans a ``WindowGroupLimit`` on both sides of the
    shuffle, so at most N rows per region leave each map task, however many
    rows a hot region holds.  For a per-group column, ``n_bound`` (the
    largest N) gives the same early cut before the exact per-group filter.
    """
    ranked = recency_rank(df, keys)
    if isinstance(n, int):
        return ranked.filter(F.col("rn") <= F.lit(n))
    if n_bound is not None:
        ranked = ranked.filter(F.col("rn") <= F.lit(int(n_bound)))
    return ranked.filter(F.col("rn") <= F.col(n))


def recent_window(df: DataFrame, n: int | str, keys: Sequence[str] = ()) -> DataFrame:
    """The five window columns of the last-N rows, ordered by region then period."""
    return (last_n_rows(df, n, keys)
            .select(*keys, *WINDOW_COLUMNS)
            .orderBy(*keys, "REGION", "PERIOD_BEGIN"))
