"""A price index of each watched market that compares every ZIP only with itself.

A market's monthly median moves when other ZIPs report, even if no price does.
Here each ZIP and each month has a level, fitted by least squares so that their
sum comes nearest to the logarithm of the price.  The months' levels are the index.

The ZIPs' levels drop out of the equations: what is left is one small matrix over
the months.  Tasks sum up their ZIPs' part of it, so prices never gather in one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipscope.plans.market_history import price_history
from zipscope.sources.tracker import newest_snapshot, read_table

PARTS = "market string, days array<int>, shared array<double>, moved array<double>, zips array<bigint>"
INDEX = "market string, PERIOD_BEGIN date, zips bigint, price_index double"


def month_equations(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each batch's part of its markets' equations, from one row of ``days`` and ``logs`` for each ZIP.

    ``shared`` adds up, for two months, one over the number of months of every ZIP that has both;
    ``moved`` is how far a month's prices lie above their ZIPs' means, and ``zips`` counts them.
    """
    for batch in batches:
        out = []
        for market, series in batch.groupby("market", dropna=False):
            size = series["days"].map(len).to_numpy()
            logs = np.concatenate(series["logs"].to_list())
            days, month = np.unique(np.concatenate(series["days"].to_list()), return_inverse=True)
            row = np.repeat(np.arange(len(size)), size)
            held = np.zeros((len(size), len(days)))
            held[row, month] = 1
            above = logs - (np.bincount(row, logs) / size)[row]
            out.append((series["market"].iloc[0], days, (held.T @ (held / size[:, None])).ravel(), np.bincount(month, above), np.bincount(month)))
        yield pd.DataFrame(out, columns=["market", "days", "shared", "moved", "zips"])


def solve_months(parts: pd.DataFrame) -> pd.DataFrame:
    """One market's index from all parts of its equations; months not linked to the latest have none."""
    days = np.unique(np.concatenate(parts["days"].to_list()))
    shared, moved, zips = np.zeros((len(days), len(days))), np.zeros(len(days)), np.zeros(len(days), np.int64)
    for part in parts.itertuples():
        at = np.searchsorted(days, part.days)
        shared[np.ix_(at, at)] += np.reshape(part.shared, (len(at), len(at)))
        moved[at] += part.moved
        zips[at] += part.zips
    linked = np.arange(len(days)) == len(days) - 1
    while (wider := (shared[linked] > 0).any(0)).sum() > linked.sum():
        linked = wider
    level = np.full(len(days), np.nan)
    level[-1] = 0
    open_ = np.flatnonzero(linked)[:-1]
    level[open_] = np.linalg.solve((np.diag(zips) - shared)[np.ix_(open_, open_)], moved[open_])
    index = pd.Series(100 * np.exp(level)).astype(object)
    return pd.DataFrame({"market": parts["market"].iloc[0], "PERIOD_BEGIN": pd.to_datetime(days, unit="D").date,
                         "zips": zips, "price_index": index.where(index.notna(), None)})


def price_index(history: DataFrame) -> DataFrame:
    """``market, PERIOD_BEGIN, zips, price_index`` from a price history with one row per market, ZIP and month.

    Prices that are null, infinite or not above 0 are left out.  The latest month of each market is 100.
    A ZIP has one price a month, so its series and the matrix are as long as the calendar, not the table.
    """
    price = F.col("median_sale_price")
    series = (history.filter((price > 0) & (price < float("inf")))
              .groupBy("market", "REGION").agg(F.collect_list(F.struct(F.unix_date("PERIOD_BEGIN").alias("day"), F.log(price).alias("log"))).alias("rows"))
              .select("market", F.col("rows.day").alias("days"), F.col("rows.log").alias("logs")))
    return series.mapInPandas(month_equations, PARTS).groupBy("market").applyInPandas(solve_months, INDEX)


def market_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each watched market's prices moved month by month, whichever ZIPs report."""
    return price_index(price_history(newest_snapshot(read_table(spark, data_dir, "zip_tracker")),
                                     read_table(spark, data_dir, "market_watchlist")))
