"""Reports over a snapshot stored by ZIP: the same results, labels in the scan's filter, and no shuffle for windows."""

import pytest

from zipscope.plans import queries as Q
from zipscope.plans import series_store as SS
from zipscope.plans.markets import watchlist_stats
from zipscope.sources.tracker import newest_snapshot, read_table


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("most", [SS.MOST_LABELS, 0])
def test_stored_series_give_the_same_summary(spark, tables, most, request, monkeypatch):
    data_dir = request.getfixturevalue(tables)
    monkeypatch.setattr(SS, "MOST_LABELS", most)
    expected = Q.watchlist_trend_summary(spark, data_dir)
    got = SS.stored_trend_summary(spark, data_dir)
    assert got.columns == expected.columns and expected.count()
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_windows_need_no_shuffle_and_labels_reach_the_scan(spark, sf001):
    store = SS.store_series(newest_snapshot(read_table(spark, sf001, "zip_tracker")))
    watchlist = read_table(spark, sf001, "market_watchlist")
    plan = watchlist_stats(SS.rows_of_markets(store, watchlist), watchlist)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Exchange hashpartitioning" not in plan
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)
    plan = SS.rows_of_markets(store, watchlist.filter("metro_word = 'Miami'"))._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [In(PARENT_METRO_REGION" in plan or "EqualTo(PARENT_METRO_REGION" in plan
