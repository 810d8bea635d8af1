"""Deliveries in parts, the packed snapshot archive and the review of claims, against plain Python versions."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from zipscope.operators import commentary as C
from zipscope.plans import claim_review as CR
from zipscope.plans import snapshot_archive as SA
from zipscope.plans.snapshot_reports import snapshot_trend_history
from zipscope.schemas import TRACKER_SCHEMA
from zipscope.session import run_dir
from zipscope.sources.insight_log import read_log
from zipscope.sources.tracker import read_table, tracker_columns
from zipscope.streaming import jobs as SJ
from zipscope.streaming.snapshots import RefreshPaths


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def counted(df) -> Counter:
    return Counter(tuple(r) for r in df.select(*SA.ROW_NAMES).collect())


def test_a_snapshot_is_commented_on_once_it_is_complete(spark, sf001):
    tracker, base = read_table(spark, sf001, "zip_tracker"), run_dir(spark, "halves")
    newest = tracker.filter(F.col("source_file").contains("2026-03-02"))
    watchlist = spark.createDataFrame([("miami", "FL", "Miami", "All Residential", 12)], "market string, state_code string, metro_word string, property_type string, window_rows int")
    asked = run_dir(spark, "asked")

    class Listener:
        def generate(self, model, prompt):
            return f"lines {prompt.count(chr(10))}"

    step = SJ.watchlist_insight_step(RefreshPaths(f"{base}/out"), watchlist, "m", Listener, asked)
    first = newest.filter(F.pmod(F.xxhash64("REGION"), F.lit(2)) == 0)
    options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    first.write.options(**options).parquet(f"{base}/landing/a")
    for _ in range(2):
        SJ.run_folders(spark, f"{base}/landing/*", f"{base}/out", SJ.refresh_folder(spark, RefreshPaths(f"{base}/out"), tracker.schema, "FL", "Miami", [step]))
        assert SJ.insight_ledger(spark, f"{base}/out").count() == 0
    newest.filter(F.pmod(F.xxhash64("REGION"), F.lit(2)) == 1).write.mode("append").parquet(f"{base}/landing/a")
    for _ in range(2):
        SJ.refresh_stream(spark, f"{base}/landing/*", tracker.schema, f"{base}/out", "FL", "Miami", [step])
    zips = newest.filter("STATE_CODE = 'FL' AND PROPERTY_TYPE = 'All Residential' AND lower(PARENT_METRO_REGION) LIKE '%miami%' AND PERIOD_BEGIN IS NOT NULL").select("REGION").dropna().distinct().count()
    empty = C.PROMPT_TEMPLATE.count("\n") + 1
    assert [r.insights for r in read_log(spark, asked).collect()] == [f"lines {empty + zips}"]


def test_raw_files_split_in_any_way_give_the_same_refresh(spark, sf001):
    text = read_table(spark, sf001, "tracker_text").dropDuplicates(["file_name", "line_no"])
    reports = []
    for parts in (1, 3):
        base = run_dir(spark, "raw")
        for day in ("2026-02-09", "2026-03-02"):
            name = text.filter(F.col("file_name").contains(day)).groupBy("file_name").count().orderBy(F.desc("count"), "file_name").first()[0]
            lines = [r.line for r in text.filter(F.col("file_name") == name).orderBy("line_no").collect()]
            for k in range(parts):
                rows = [(line,) for line in [lines[0], *lines[1 + k :: parts]]]
                spark.createDataFrame(rows, "line string").coalesce(1).write.mode("append").option("compression", "gzip").text(f"{base}/landing/{day}")
            for _ in range(2):
                report = SJ.raw_refresh_stream(spark, f"{base}/landing/*", f"{base}/out", f"{base}/log", "FL", "Miami", "All Residential", 12, "m", C.TableDigestClient)
        reports.append(sorted(map(tuple, report.collect())))
        assert [r.id for r in read_log(spark, f"{base}/log").orderBy("id").collect()] == [r[-1] for r in reports[-1] if r[-1]]
    assert reports[0] == reports[1] and len(reports[0]) == 2 and all(r[1] >= r[2] > 0 for r in reports[0])


def test_every_snapshot_can_be_rebuilt(spark, data_dir):
    tracker, base = read_table(spark, data_dir, "zip_tracker"), run_dir(spark, "archive")
    packed = SA.pack_snapshots(spark, base, tracker)
    days = sorted({re.search(r"\d{4}-\d\d-\d\d", r[0])[0] for r in tracker.select("source_file").distinct().collect()})
    held = {day: counted(tracker_columns(tracker.filter(F.col("source_file").contains(day)))) for day in days}
    for day in days:
        assert counted(SA.snapshot_of(packed, pd.Timestamp(day).date())) == held[day]
    runs = Counter()
    for row in set().union(*held.values()):
        began = None
        for i, day in enumerate(days):
            n = held[day][row]
            began = day if i == 0 or held[days[i - 1]][row] != n else began
            if n and (i + 1 == len(days) or held[days[i + 1]][row] != n):
                runs[(began, day, n, *row)] += 1
    assert Counter((str(r[0]), str(r[1]), *r[2:]) for r in packed.collect()) == runs
    assert SA.pack_snapshots(spark, base, tracker).count() == packed.count()
    with pytest.raises(ValueError):
        SA.add_snapshot(spark, base, tracker, pd.Timestamp(days[0]).date())


def test_adding_a_snapshot_reads_its_rows_once(spark):
    base, read = run_dir(spark, "archive"), spark.sparkContext.accumulator(0)
    days = [dt.date(2026, 2, 9), dt.date(2026, 2, 16), dt.date(2026, 2, 23)]
    held = [["a", None, None], ["a", None, "b"], ["b", None, "b"]]
    source = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRACKER_SCHEMA)

    def noted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    for day, regions in zip(days, held):
        rows = spark.createDataFrame([{"REGION": r, "LAST_UPDATED": str(day), "INVENTORY": float("nan")} for r in regions], source)
        SA.add_snapshot(spark, base, rows.mapInArrow(noted, source), day)
    assert read.value == sum(map(len, held))
    packed = SA.read_packed(spark, base).select("from_snapshot", "to_snapshot", "copies", "REGION", "INVENTORY").collect()
    assert Counter(map(tuple, packed)) == Counter([
        (days[0], days[1], 1, "a", None), (days[0], days[0], 2, None, None), (days[1], days[2], 1, None, None),
        (days[1], days[1], 1, "b", None), (days[2], days[2], 2, "b", None)])


def test_claims_beside_the_data_then_at_hand(spark, data_dir):
    log, files, watched = (pd.read_parquet(f"{data_dir}/{name}.parquet") for name in ("insight_log", "tracker_files", "market_watchlist"))
    files = files[files.file_name.isin(pd.read_parquet(f"{data_dir}/zip_tracker.parquet", columns=["source_file"]).source_file.unique())]
    changes = defaultdict(list)
    for r in snapshot_trend_history(spark, data_dir).filter("pct_change IS NOT NULL").collect():
        changes[r.source_file, r.zip].append(r.pct_change)
    expected = {}
    for e in log.itertuples():
        if not (e.market is None or e.market in set(watched.market)):
            continue
        landed = files[files.landed_at <= e.generated_at].sort_values("snapshot_date")
        name = landed.file_name.iloc[-1] if len(landed) else None
        for i, line in enumerate(re.split(r"\r\n|\r|\n", e.insights), 1):
            tokens = set(re.findall(r"(?<![^\W_]|\.)([0-9]{5})(?![^\W_]|\.[0-9])", line))
            claims = re.findall(r"(?<![^\W_]|[.,])([0-9]+(?:\.[0-9]+)?)%", line)
            if len(tokens) == len(claims) == 1:
                token = tokens.pop()
                expected[e.id, i] = token, float(claims[0]), name, e.market is None and max(changes[name, token], default=None)
    got = {(r.id, r.line): tuple(r)[2:] for r in CR.insight_percent_claims(spark, data_dir).collect()}
    assert got.keys() == expected.keys() and got
    for key, (*claim, actual) in expected.items():
        assert got[key][:3] == tuple(claim) and (actual is False or got[key][3] == actual)
