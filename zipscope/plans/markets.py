"""From tracker rows to per-ZIP window figures, for one market or many.

Single-market runs take a state, a metro word, a property type and N.
Watchlist runs take a table of markets, each with its own four values, and
carry a ``market`` key through every window, aggregate and output, so all
markets run in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipscope.operators.filters import filter_market, market_predicate
from zipscope.operators.summaries import window_stats
from zipscope.operators.windows import last_n_rows, window_input


def market_window(rows: DataFrame, property_type: str, n: int) -> DataFrame:
    """The ranked last-N window of one market's rows for one property type."""
    return last_n_rows(window_input(rows, property_type), n)


def market_stats(rows: DataFrame, state: str, word: str, property_type: str, n: int) -> DataFrame:
    """Per-REGION window figures of one market (rows: one snapshot's tracker rows)."""
    return window_stats(market_window(filter_market(rows, state, word), property_type, n))


def type_stats(rows: DataFrame, n: int, keys: Sequence[str] = ()) -> DataFrame:
    """Window figures per (keys, property_type, REGION), every property type at once."""
    typed = rows.filter(F.col("PROPERTY_TYPE").isNotNull()).withColumn("property_type", F.col("PROPERTY_TYPE"))
    k = [*keys, "property_type"]
    return window_stats(last_n_rows(window_input(typed, None, k), n, k), k)


def watchlist_rows(rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Tracker rows tagged with every watched market they belong to.

    A row matching several markets appears once per market.  The watchlist
    is a small configuration table: the join is an equi-join on the state
    code with the metro-word test as a residual condition.
    """
    wl = watchlist.select(
        F.col("market"),
        F.col("state_code").alias("_w_state"),
        F.col("metro_word").alias("_w_word"),
        F.col("property_type").alias("_w_type"),
        F.col("window_rows").alias("_w_rows"),
    )
    cond = (F.col("STATE_CODE") == F.col("_w_state")) & market_predicate(
        F.col("_w_state"), F.col("_w_word"))
    return rows.join(wl, cond, "inner")


def watchlist_window(rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Each watched market's ranked last-N window, with its own type and N."""
    tagged = watchlist_rows(rows, watchlist)
    n_bound = watchlist.agg(F.max("window_rows")).first()[0] or 0
    win_in = window_input(tagged.withColumnRenamed("_w_rows", "window_rows"),
                          F.col("_w_type"), ["market", "window_rows"])
    return last_n_rows(win_in, "window_rows", ["market"], n_bound=n_bound).drop("window_rows")


def watchlist_stats(rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per (market, REGION) window figures for every watched market."""
    return window_stats(watchlist_window(rows, watchlist), ["market"])
