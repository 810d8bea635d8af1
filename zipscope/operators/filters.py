"""Market selection: an exact state code and a metro word matched in any case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipscope.functions.expressions import col_of


def _value(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def metro_contains(word, metro: Column | str = "PARENT_METRO_REGION") -> Column:
    """The metro label holds ``word`` as plain text, ignoring case; NULL for no label."""
    return F.contains(F.lower(col_of(metro)), F.lower(_value(word)))


def market_predicate(state, word, state_col: Column | str = "STATE_CODE",
                     metro: Column | str = "PARENT_METRO_REGION") -> Column:
    """State code equal exactly (case and spaces count) and the metro word found.

    Made for filters, which drop NULL: the plain equality reaches the Parquet scan.
    """
    return (col_of(state_col) == _value(state)) & metro_contains(word, metro)


def filter_market(df: DataFrame, state, word) -> DataFrame:
    """Rows of one market; rows with a NULL state or metro are dropped."""
    return df.filter(market_predicate(state, word))
