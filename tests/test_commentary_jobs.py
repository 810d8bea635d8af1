"""The jobs that ask for commentary, log it and feed the dashboard, over whole tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipscope.plans import commentary_jobs as CJ
from zipscope.plans import queries as Q
from zipscope.session import run_dir
from zipscope.sources.files import read_csv
from zipscope.sources.insight_log import read_log


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_every_prompt_gets_one_reply_and_one_log_entry(spark, data_dir):
    prompts = {r.market for r in CJ.market_prompts(spark, data_dir).collect()}
    replies = CJ.generate_text(spark, data_dir).collect()
    assert sorted(r.market for r in replies) == sorted(prompts) and all(r.insights and r.error is None for r in replies)
    top = read_log(spark, f"{data_dir}/insight_log.parquet").agg(F.max("id")).first()[0] or 0
    logged = CJ.watchlist_insights(spark, data_dir).orderBy("market").collect()
    assert [(r.market, r.id) for r in logged] == [(m, top + i) for i, m in enumerate(sorted(prompts), 1)]
    single = CJ.market_insights(spark, data_dir).collect()
    assert [r.id for r in single] == [top + 1] and single[0].insights.count("\n- ") in (2, 3)


def test_feeds_hold_each_market_s_own_newest_insight(spark, data_dir):
    newest = {}
    for r in read_log(spark, f"{data_dir}/insight_log.parquet").orderBy("generated_at", "id").collect():
        newest[r.market] = r.insights
    rows = CJ.watchlist_dashboard_feed(spark, data_dir).collect()
    assert len(rows) == Q.watchlist_zip_snapshot(spark, data_dir).count() and all(r.latest_insights == newest.get(r.market) for r in rows)
    stats = {}
    for r in Q.watchlist_zip_snapshot(spark, data_dir).collect():
        stats.setdefault(r.market, []).append(r)
    kpis = {r.market: r for r in CJ.dashboard_kpi_summary(spark, data_dir).collect()}
    assert kpis.keys() == stats.keys()
    for market, zips in stats.items():
        sold = [r.homes_sold for r in zips if r.homes_sold is not None]
        assert kpis[market].zips == len(zips) and (kpis[market].homes_sold == pytest.approx(sum(sold)) if sold else kpis[market].homes_sold is None)


def test_failures_are_counted_and_the_replies_kept(spark):
    class Down:
        def generate(self, model, prompt):
            if prompt != "0":
                raise OSError("no answer")
            return "fine"

    prompts, path = spark.range(30).select(F.col("id").cast("string").alias("market"), F.col("id").cast("string").alias("prompt")), f"{run_dir(spark, 'down')}/r"
    with pytest.raises(CJ.GenerationError, match="^29 model calls failed.*OSError.*" + path):
        CJ.store_replies(prompts, "m", Down, path)
    assert spark.read.parquet(path).filter("insights = 'fine'").count() == 1


def test_a_missing_csv_column_is_named(spark):
    path = f"{run_dir(spark, 'csv')}/c"
    spark.createDataFrame([("1",)], "a string").write.csv(path, header=True)
    with pytest.raises(ValueError, match="lacks the columns b"):
        read_csv(spark, path, T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())]))
