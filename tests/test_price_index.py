"""The price index against a least-squares fit of all levels at once, and its laws on made-up prices."""

import datetime as dt
import math

import numpy as np
import pytest

from zipscope.plans.market_history import zip_price_trend_feed
from zipscope.plans.price_index import market_price_index, price_index

HISTORY = "market string, REGION string, PERIOD_BEGIN date, median_sale_price double"


def fitted(rows):
    """{(market, period): (zips, index)} with every ZIP's and month's level as an unknown of its own."""
    out = {}
    for market in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == market and r[3] is not None and 0 < r[3] < math.inf]
        regions, periods = sorted({r[1] for r in mine}), sorted({r[2] for r in mine})
        if not mine:
            continue
        x = np.zeros((len(mine), len(regions) + len(periods)))
        for i, r in enumerate(mine):
            x[i, regions.index(r[1])] = x[i, len(regions) + periods.index(r[2])] = 1
        level = np.linalg.lstsq(x, np.log([r[3] for r in mine]), rcond=None)[0][len(regions):]
        linked, before = {periods[-1]}, 0
        while len(linked) > before:
            before = len(linked)
            near = {r[1] for r in mine if r[2] in linked}
            linked |= {r[2] for r in mine if r[1] in near}
        for p, v in zip(periods, level):
            out[market, p] = sum(r[2] == p for r in mine), 100 * math.exp(v - level[-1]) if p in linked else None
    return out


def found(df):
    return {(r.market, r.PERIOD_BEGIN): (r.zips, r.price_index) for r in df.collect()}


def same(a, b):
    assert set(a) == set(b)
    for k, (zips, index) in a.items():
        assert b[k][0] == zips and (b[k][1] == index if index is None else b[k][1] == pytest.approx(index, rel=1e-8)), k


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_index_of_the_watched_markets(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    rows = [tuple(r) for r in zip_price_trend_feed(spark, data_dir).select("market", "REGION", "PERIOD_BEGIN", "median_sale_price").collect()]
    got = found(market_price_index(spark, data_dir))
    assert got
    same(fitted(rows), got)


def test_a_changing_mix_of_zips_moves_nothing(spark):
    month = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(20)]
    rows = [("steady", f"z{z}", month[m], 1000.0 * (z + 1) * 1.01**m) for z in range(9) for m in range(20) if (z + m) % 3]
    rows += [("split", "a", month[0], 5.0), ("split", "a", month[1], 6.0), ("split", "b", month[2], 7.0), ("split", "b", month[3], 14.0)]
    rows += [("odd", "a", month[0], None), ("odd", "a", month[1], math.inf), ("odd", "a", month[2], 0.0), ("odd", "a", month[3], 3.0), (None, "a", month[0], 2.0)]
    got = found(price_index(spark.createDataFrame(rows, HISTORY).repartition(5)))
    for m in range(20):
        assert got["steady", month[m]] == (6, pytest.approx(100 * 1.01 ** (m - 19)))
    assert [got["split", p] for p in month[:4]] == [(1, None), (1, None), (1, pytest.approx(50)), (1, 100)]
    assert [k for k in got if k[0] == "odd"] == [("odd", month[3])] and len(got) == 26 and got[None, month[0]] == (1, 100)
    assert price_index(spark.createDataFrame([], HISTORY)).count() == 0
