"""Stored tables after repeated, empty and split loads, and what reaches the scan."""

import datetime as dt
import re

import pytest

from zipscope.functions.expressions import plain_decimal_text
from zipscope.plans import queries as Q
from zipscope.plans.history import merge_files
from zipscope.session import run_dir
from zipscope.sources.insight_log import append_entries, read_log
from zipscope.sources.tracker import read_table


def test_state_and_type_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plan = Q.zip_trend_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(STATE_CODE,FL)" in plan and "EqualTo(PROPERTY_TYPE,All Residential)" in plan


@pytest.mark.parametrize("value,text", [
    (1 / 3000, "0.0003333333333333333"), (1.2345678901234567e-4, "0.00012345678901234567"), (1e-20, "0." + "0" * 19 + "1"),
    (1e21, "1" + "0" * 21 + ".0"), (-12345678.5, "-12345678.5"), (1.25e7, "12500000.0"), (0.5, "0.5"), (float("nan"), "NaN")])
def test_numbers_keep_every_digit(spark, value, text):
    got = spark.createDataFrame([(value,)], "x double").select(plain_decimal_text("x")).first()[0]
    assert got == text and (value != value or float(got) == value)


def test_a_merge_stopped_before_its_ledger_runs_again(spark, sf001, monkeypatch):
    tracker, base = read_table(spark, sf001, "zip_tracker"), run_dir(spark, "stopped")
    create = type(spark).createDataFrame

    def stop_at_the_ledger(self, data, *args, **options):
        if data:
            raise OSError("stopped")
        return create(self, data, *args, **options)

    with monkeypatch.context() as m:
        m.setattr(type(spark), "createDataFrame", stop_at_the_ledger)
        with pytest.raises(OSError):
            merge_files(spark, base, tracker)
    left_over = spark.read.parquet(f"{base}/history/*").count()
    first = merge_files(spark, base, tracker)
    again = merge_files(spark, base, tracker)
    assert first.count() == left_over > 0 and sorted(again.inputFiles()) == sorted(first.inputFiles())


def test_an_entry_is_appended_as_given_and_needs_a_text(spark):
    path, at = f"{run_dir(spark, 'log')}/log", dt.datetime(2026, 3, 9, 6, tzinfo=dt.timezone.utc)
    schema = "market string, model string, insights string"
    for text in (" ", "made up for this test"):
        append_entries(spark, path, spark.createDataFrame([(None, "m", text)], schema), at)
    with pytest.raises(ValueError):
        append_entries(spark, path, spark.createDataFrame([(None, "m", None)], schema), at)
    assert [(r.id, r.insights) for r in read_log(spark, path).orderBy("id").collect()] == [(1, " "), (2, "made up for this test")]
