"""Plan shape and properties: group limits kept, no Python outside generation,
results independent of input order and partitioning."""

import pytest
from pyspark.sql import functions as F

from zipscope.operators import summaries as S
from zipscope.plans import queries as Q
from zipscope.plans.markets import market_stats
from zipscope.sources.tracker import newest_snapshot, read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_keeps_the_group_limit_and_stays_on_the_jvm(spark, sf001):
    plan = _plan(Q.zip_trend_summary(spark, sf001))
    assert "WindowGroupLimit" in plan
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["zip_snapshot", "watchlist_trend_summary", "national_trend_summary",
                                  "recent_window", "filter_market_job"])
def test_no_python_in_the_summaries(spark, sf001, name):
    assert not any(node in _plan(getattr(Q, name)(spark, sf001)) for node in PYTHON_NODES)


def test_pushed_filters_reach_the_scan(spark, sf001):
    plan = Q.zip_trend_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "source_file" in plan


def test_result_ignores_input_order_and_partitioning(spark, sf001):
    rows = newest_snapshot(read_table(spark, sf001, "zip_tracker"))
    base = S.trend_summary(market_stats(rows, "FL", "Miami", "All Residential", 12)).collect()
    shuffled = rows.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=5))
    other = S.trend_summary(market_stats(shuffled, "FL", "Miami", "All Residential", 12)).collect()
    assert [tuple(r) for r in base] == [tuple(r) for r in other]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = S.trend_summary(market_stats(rows, "FL", "Miami", "All Residential", 12)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert [tuple(r) for r in base] == [tuple(r) for r in again]
