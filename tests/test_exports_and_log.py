"""CSV exports read back exactly; summary text; feeds; log appends; generation failures."""

import csv
import io
import re

import pandas as pd
import pytest
from zipscope.operators import commentary as C
from zipscope.plans import commentary_jobs as CJ
from zipscope.plans import queries as Q
from zipscope.plans.markets import market_stats
from zipscope.sources.insight_log import append_entries, read_log
from zipscope.session import run_dir


def _pdf(df):
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns, dtype=object)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_summary_text_lists_the_summary_in_order(spark, request, which):
    d = request.getfixturevalue(which)
    row = CJ.summary_csv_text(spark, d).first()
    lines = list(csv.reader(io.StringIO(row.text)))
    assert lines[0] == ["zip", "months", "start_price", "end_price", "pct_change", "avg_homes_sold", "avg_inventory"]
    assert row.text.endswith("\n")
    summary = Q.zip_trend_summary(spark, d).collect()
    assert row.zip_count == len(summary) == len(lines) - 1

    def num(s):
        return None if s == "" else float(s)
    for line, s in zip(lines[1:], summary):
        assert line[0] == s.zip and int(line[1]) == s.months
        assert [num(x) for x in line[2:]] == [s.start_price, s.end_price, s.pct_change, s.avg_homes_sold, s.avg_inventory]
        assert not any("E" in x for x in line[2:])


def test_feed_carries_the_newest_entry(spark, sf001):
    feed = CJ.dashboard_feed(spark, sf001).collect()
    latest = pd.read_parquet(f"{sf001}/insight_log.parquet").sort_values(["generated_at", "id"]).iloc[-1]
    assert feed and all(r.latest_insights == latest.insights for r in feed)
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}\+00:00", r.insights_generated_at) for r in feed)
    assert [r.zip_code for r in feed] == sorted(r.zip_code for r in feed)
    snap = Q.zip_snapshot(spark, sf001).collect()
    assert [tuple(r)[:5] for r in feed] == [tuple(r) for r in snap]


def test_append_creates_numbers_and_refuses_nulls(spark):
    import datetime as dt
    path = f"{run_dir(spark, 'log')}/insight_log"
    first = spark.createDataFrame([("m1", "model-a", "text one ")], "market string, model string, insights string")
    added = append_entries(spark, path, first, dt.datetime(2026, 3, 2, 8, 0)).collect()
    assert [r.id for r in added] == [1]
    two = spark.createDataFrame([(None, "model-a", ""), ("m2", "model-a", "x")],
                                "market string, model string, insights string")
    added = append_entries(spark, path, two, dt.datetime(2026, 3, 9, 8, 0)).collect()
    assert sorted(r.id for r in added) == [2, 3]
    bad = spark.createDataFrame([("m3", None, "x")], "market string, model string, insights string")
    with pytest.raises(ValueError):
        append_entries(spark, path, bad, dt.datetime(2026, 3, 16, 8, 0))
    log = read_log(spark, path).collect()
    assert len(log) == 3 and any(r.insights == "text one " for r in log) and any(r.insights == "" for r in log)


class FailingClient:
    def generate(self, model, prompt):
        raise ConnectionError("no model server")


def test_failed_calls_fail_the_job_or_stay_as_rows(spark, sf001):
    prompts = CJ.market_prompts(spark, sf001)
    with pytest.raises(CJ.GenerationError):
        CJ.store_replies(prompts, "m", FailingClient, f"{run_dir(spark, 'r')}/replies")
    kept = CJ.store_replies(prompts, "m", FailingClient, f"{run_dir(spark, 'r')}/replies", keep_errors=True)
    rows = kept.collect()
    assert len(rows) == prompts.count() and all(r.insights is None and r.error for r in rows)


def test_market_insight_logs_one_entry(spark, sf001):
    base = run_dir(spark, "mi")
    log_path = f"{base}/log"
    read_log(spark, f"{sf001}/insight_log.parquet").write.parquet(log_path)
    before = read_log(spark, log_path).agg({"id": "max"}).first()[0]
    stats = market_stats(CJ._newest(spark, sf001), "FL", "Miami", "All Residential", 12)
    out = CJ.single_market_insight(spark, stats, "Miami", "All Residential", 12, "m", C.default_client,
                                   log_path, base).collect()
    assert len(out) == 1 and out[0].id == before + 1 and out[0].insights
    with pytest.raises(CJ.GenerationError):
        CJ.single_market_insight(spark, stats, "Miami", "All Residential", 12, "m", FailingClient,
                                 log_path, f"{base}/again")
    assert read_log(spark, log_path).count() == read_log(spark, f"{sf001}/insight_log.parquet").count() + 1


def test_prompts_hold_their_table(spark, sf001):
    prompts = {r.market: r for r in CJ.market_prompts(spark, sf001).collect()}
    wl = {r.market: r for r in pd.read_parquet(f"{sf001}/market_watchlist.parquet").itertuples()}
    for market, p in prompts.items():
        assert f"up to {wl[market].window_rows}\n" in p.prompt and f"covered: {p.zip_count}\n" in p.prompt
        assert wl[market].metro_word in p.prompt and wl[market].property_type in p.prompt
        assert "zip,months,start_price" in p.prompt and "3 to 4" in p.prompt
