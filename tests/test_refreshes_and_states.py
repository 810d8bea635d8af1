"""The national refresh against a full run, and state commentary in bounded prompts that survives a stop."""

import itertools
import os

import pytest
from pyspark.sql import functions as F

from zipscope.operators.summaries import trend_summary
from zipscope.plans import state_commentary as SC
from zipscope.plans.commentary_jobs import GenerationError
from zipscope.plans.markets import market_stats, type_stats
from zipscope.session import run_dir
from zipscope.sources.tracker import newest_snapshot, read_table
from zipscope.streaming import national


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_the_refreshed_summary_equals_a_full_run(spark, data_dir, monkeypatch):
    tracker, base = read_table(spark, data_dir, "zip_tracker"), run_dir(spark, "national")
    computed = []
    stats = national.type_stats
    monkeypatch.setattr(national, "type_stats", lambda rows, *rest: (computed.append(rows.select("PROPERTY_TYPE", "REGION").distinct().count()), stats(rows, *rest))[1])
    seen, expected = {}, {}
    for day in ("2026-02-09", "2026-03-02"):
        snapshot = tracker.filter(F.col("source_file").contains(day))
        snapshot.repartition(3).write.parquet(f"{base}/landing/{day}")
        got = national.national_refresh_stream(spark, f"{base}/landing/*", tracker.schema, f"{base}/out", 12)
        full = trend_summary(type_stats(snapshot, 12), ["property_type"], ordered=False, keep_region=True)
        assert rows_of(got.drop("changed_in")) == rows_of(full)
        series = {}
        for r in snapshot.filter("PROPERTY_TYPE IS NOT NULL AND REGION IS NOT NULL AND PERIOD_BEGIN IS NOT NULL").collect():
            figures = (None if v is None or v != v else v for v in (r.MEDIAN_SALE_PRICE, r.HOMES_SOLD, r.INVENTORY))
            series.setdefault((r.PROPERTY_TYPE, r.REGION), []).append(str((r.PERIOD_BEGIN, *figures)))
        series = {k: sorted(v) for k, v in series.items()}
        expected = {k: expected[k] if seen.get(k) == v else day for k, v in series.items()}
        assert {(r.property_type, r.REGION): str(r.changed_in) for r in got.collect()} == expected
        assert computed[-1] == sum(changed == day for changed in expected.values())
        seen = series
    # Shuffled rows and another publication time change nothing.
    again = snapshot.withColumns({"source_file": F.lit("zip_tracker/2026-03-09/tracker.tsv.gz"), "LAST_UPDATED": F.lit("later")})
    again.orderBy(F.rand(1)).write.parquet(f"{base}/landing/2026-03-09")
    assert rows_of(national.national_refresh_stream(spark, f"{base}/landing/*", tracker.schema, f"{base}/out", 12)) == rows_of(got)
    assert computed[-1] == 0


def test_state_tables_are_whole_and_bounded(spark, data_dir):
    rows = newest_snapshot(read_table(spark, data_dir, "zip_tracker"))
    tables = SC.state_tables(rows, "All Residential", 12, 400).orderBy("state_code", "part").collect()
    states = [r[0] for r in rows.filter("STATE_CODE IS NOT NULL AND REGION IS NOT NULL AND PERIOD_BEGIN IS NOT NULL AND PROPERTY_TYPE = 'All Residential'").select("STATE_CODE").distinct().collect()]
    assert {r.state_code for r in tables} == set(states)
    for state, parts in itertools.groupby(tables, lambda r: r.state_code):
        parts = list(parts)
        cut = [r.table_text.removeprefix(SC.HEADER).splitlines(keepends=True) for r in parts]
        assert [r.part for r in parts] == list(range(1, len(parts) + 1)) and [r.zips for r in parts] == [len(lines) for lines in cut]
        assert all(len(r.table_text) <= 400 or r.zips == 1 for r in parts)
        assert all(len(a.table_text) + len(b[0]) > 400 for a, b in zip(parts, cut[1:]))
        whole = trend_summary(market_stats(rows.filter(F.col("STATE_CODE") == state).withColumn("PARENT_METRO_REGION", F.lit("x")), state, "x", "All Residential", 12))
        assert [line.split(",")[0] for lines in cut for line in lines] == [r.zip for r in whole.collect()]


class Sometimes:
    """Counts its calls in a folder and fails for one state until a file there says otherwise."""

    def __init__(self, folder: str):
        self.folder, self.answered_by = folder, "counting"

    def generate(self, model, prompt):
        with open(os.path.join(self.folder, "calls"), "a") as calls:
            calls.write("x")
        if "State: FL\n" in prompt and not os.path.exists(os.path.join(self.folder, "mended")):
            raise OSError("no answer")
        return "fine"


def test_a_second_run_asks_only_for_what_is_missing(spark, sf001, tmp_path):
    rows, folder = newest_snapshot(read_table(spark, sf001, "zip_tracker")), str(tmp_path)
    args = ("All Residential", 12, 400, "m", lambda: Sometimes(folder), f"{run_dir(spark, 'replies')}/r")
    tables = SC.state_tables(rows, "All Residential", 12, 400)
    failing, every = tables.filter("state_code = 'FL'").count(), tables.count()
    with pytest.raises(GenerationError, match=f"^{failing} model calls failed"):
        SC.comment_on_states(rows, *args)
    assert len((tmp_path / "calls").read_text()) == every
    (tmp_path / "mended").touch()
    replies = SC.comment_on_states(rows, *args).collect()
    assert len(replies) == every and {(r.model, r.insights) for r in replies} == {("counting", "fine")}
    assert len((tmp_path / "calls").read_text()) == every + failing
