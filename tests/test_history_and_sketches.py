"""History merge, series changes, publication times, ranks and approximate figures."""

import datetime as dt
import math
import re

import pandas as pd
import pytest

from zipscope.plans import insight_reports as IR
from zipscope.plans import queries as Q
from zipscope.plans import snapshot_reports as R

KEY = ["REGION", "PROPERTY_TYPE", "PERIOD_BEGIN"]


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _tracker(data_dir):
    df = pd.read_parquet(f"{data_dir}/zip_tracker.parquet")
    df["d"] = df.source_file.str.extract(r"(\d{4}-\d{2}-\d{2})")[0]
    return df


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, pd.Timestamp):
        a = a.date()
    return a == b


def test_upsert_keeps_the_newest_dated_copy(spark, data_dir):
    t = _tracker(data_dir).dropna(subset=KEY)
    newest = t.groupby(KEY, dropna=False)["d"].transform("max")
    winners = t[t.d == newest]
    got = {(r.REGION, r.PROPERTY_TYPE, r.PERIOD_BEGIN): r for r in R.upsert_tracker_history(spark, data_dir).collect()}
    assert len(got) == len(winners.groupby(KEY).size())
    for key, grp in winners.groupby(KEY):
        r = got[(key[0], key[1], key[2].date() if hasattr(key[2], "date") else key[2])]
        assert str(r.snapshot_date) == grp.d.iloc[0]
        assert any(all(_same(c[n], getattr(r, n)) for n in ["MEDIAN_SALE_PRICE", "HOMES_SOLD", "LAST_UPDATED"])
                   for _, c in grp.iterrows())


def test_upsert_is_idempotent(spark, sf001):
    a = R.upsert_tracker_history(spark, sf001)
    assert a.count() == a.distinct().count() == a.select(*KEY).distinct().count()


def test_series_changes_match_plain_sets(spark, data_dir):
    t = _tracker(data_dir).dropna(subset=["REGION", "PROPERTY_TYPE"])
    new_name = t[t.d == t.d.max()].source_file.iloc[0]
    old = t[t.source_file == R.COMPARED_SNAPSHOT]
    new = t[t.source_file == new_name]

    def prices(df):
        out = {}
        for k, g in df.dropna(subset=["PERIOD_BEGIN"]).groupby(["REGION", "PROPERTY_TYPE", "PERIOD_BEGIN"]):
            out[k] = {("nan" if v is None or (isinstance(v, float) and math.isnan(v)) else v)
                      for v in g.MEDIAN_SALE_PRICE}
        return out
    po, pn = prices(old), prices(new)
    got = {(r.REGION, r.PROPERTY_TYPE): r for r in R.snapshot_series_changes(spark, data_dir).collect()}
    series = set(map(tuple, old[["REGION", "PROPERTY_TYPE"]].values)) | set(map(tuple, new[["REGION", "PROPERTY_TYPE"]].values))
    assert set(got) == series
    for s in series:
        o = len(old[(old.REGION == s[0]) & (old.PROPERTY_TYPE == s[1])])
        n = len(new[(new.REGION == s[0]) & (new.PROPERTY_TYPE == s[1])])
        status = "added" if o == 0 else "dropped" if n == 0 else "kept"
        revised = sum(1 for k in po if k[:2] == s and k in pn and po[k] != pn[k]) if status == "kept" else 0
        r = got[s]
        assert (r.old_rows, r.new_rows, r.status, r.revised_periods) == (o, n, status, revised)


def _parse_time(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4}-\d\d-\d\d) (\d\d:\d\d:\d\d)(?:\.(\d{1,6}))?", text)
    z = re.fullmatch(r"(\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d)Z", text)
    try:
        if m:
            return dt.datetime.fromisoformat(f"{m[1]} {m[2]}.{(m[3] or '').ljust(6, '0')}")
        if z:
            return dt.datetime.fromisoformat(f"{z[1]} {z[2]}")
    except ValueError:
        return None
    return None


def test_publication_times(spark, data_dir):
    t = _tracker(data_dir)
    t["p"] = [_parse_time(x) for x in t.LAST_UPDATED]
    expected = {}
    for (f, p), g in t.groupby(["source_file", t.p.astype(object).where(t.p.notna(), "none")], dropna=False):
        expected[(f, None if p == "none" else pd.Timestamp(p).to_pydatetime())] = (len(g), g.LAST_UPDATED.dropna().nunique())
    got = {(r.source_file, r.published_at): (r.rows, r.texts) for r in R.snapshot_publication_times(spark, data_dir).collect()}
    assert got == expected


def test_recency_rank_numbers_each_region(spark, data_dir):
    rows = Q.recency_rank_job(spark, data_dir).collect()
    by_region = {}
    for r in rows:
        by_region.setdefault(r.REGION, []).append(r)
    for region, rs in by_region.items():
        rs.sort(key=lambda r: r.rn)
        assert [r.rn for r in rs] == list(range(1, len(rs) + 1))
        periods = [r.PERIOD_BEGIN for r in rs]
        assert periods == sorted(periods, reverse=True)


def test_approx_zip_counts_are_close(spark, data_dir):
    exact = {r.metro: r for r in R.metro_zip_counts(spark, data_dir).collect()}
    approx = {r.metro: r for r in R.approx_metro_zip_counts(spark, data_dir).collect()}
    assert set(exact) == set(approx)
    close = sum(1 for m in exact if abs(approx[m].zip_count - exact[m].zip_count) <= 0.05 * exact[m].zip_count)
    assert close >= 0.95 * len(exact)
    assert all(approx[m].rows == exact[m].rows and (approx[m].zip_count > 0) == (exact[m].zip_count > 0) for m in exact)


def test_approx_quartiles_pick_ranked_values(spark, data_dir):
    summary = Q.watchlist_trend_summary(spark, data_dir).collect()
    got = {r.market: r for r in R.approx_price_change_quantiles(spark, data_dir).collect()}
    values = {}
    for s in summary:
        if s.pct_change is not None:
            values.setdefault(s.market, []).append(s.pct_change)
    assert set(got) == set(values)
    for market, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[market].zips == n
        for q, est in ((0.25, got[market].p25), (0.5, got[market].p50), (0.75, got[market].p75)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and any(abs(rk - q * n) <= max(1, 0.01 * n) for rk in ranks)


def test_zip_mentions(spark, data_dir):
    log = pd.read_parquet(f"{data_dir}/insight_log.parquet")
    wl = set(pd.read_parquet(f"{data_dir}/market_watchlist.parquet").market)
    zips = {}
    for s in Q.watchlist_trend_summary(spark, data_dir).collect():
        zips.setdefault(s.market, set()).add(s.zip)
    expected = set()
    for r in log.itertuples():
        if r.market is None or r.market not in wl or r.insights is None:
            continue
        for tok in set(re.findall(r"(?<![^\W_\d]|\d|\.)(\d{5})(?![^\W_\d]|\d|\.)", r.insights, flags=re.ASCII)):
            if all(c.isascii() for c in tok):
                expected.add((r.id, r.market, tok, tok in zips.get(r.market, set())))
    got = {(r.id, r.market, r.token, r.in_summary) for r in IR.insight_zip_mentions(spark, data_dir).collect()}
    assert got == expected


def test_market_monthly_activity(spark, data_dir):
    t = _tracker(data_dir)
    t = t[t.d == t.d.max()]
    wl = pd.read_parquet(f"{data_dir}/market_watchlist.parquet")
    expected = {}
    for w in wl.itertuples():
        m = t[(t.STATE_CODE == w.state_code) & t.PARENT_METRO_REGION.notna()
              & t.PARENT_METRO_REGION.fillna("").str.lower().str.contains(w.metro_word.lower(), regex=False)
              & (t.PROPERTY_TYPE == w.property_type) & t.REGION.notna() & t.PERIOD_BEGIN.notna()]
        # Of several rows for one ZIP and month, the highest price counts, then the most sales and inventory.
        m = m.sort_values(["MEDIAN_SALE_PRICE", "HOMES_SOLD", "INVENTORY"], ascending=False, na_position="last").drop_duplicates(["REGION", "PERIOD_BEGIN"])
        for month, g in m.groupby("PERIOD_BEGIN"):
            prices = sorted(v for v in g.MEDIAN_SALE_PRICE if v == v and v is not None)
            expected[(w.market, month)] = (g.REGION.nunique(), g.HOMES_SOLD.sum(min_count=1),
                                           g.INVENTORY.sum(min_count=1), prices)
    got = {(r.market, r.month): r for r in R.market_monthly_activity(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for k, (zips, sold, inv, prices) in expected.items():
        r = got[k]
        assert r.zips == zips
        for a, b in ((r.homes_sold, sold), (r.inventory, inv)):
            assert b != b if a is None else math.isclose(a, b, rel_tol=1e-9)
        if prices:
            ranks = [i + 1 for i, v in enumerate(prices) if v == r.median_zip_price]
            assert ranks and any(abs(rk - 0.5 * len(prices)) <= max(1, 0.01 * len(prices)) for rk in ranks)
        else:
            assert r.median_zip_price is None


def test_history_merge_file_by_file_equals_merge_at_once(spark, sf001):
    from pyspark.sql import functions as F
    from zipscope.plans.history import merge_files
    from zipscope.session import run_dir
    from zipscope.sources.tracker import read_table
    tracker = read_table(spark, sf001, "zip_tracker")
    base = run_dir(spark, "hist")
    # Land in landing order: the partial, older-dated file arrives last.
    for name in ["zip_tracker/2026-02-09/tracker.tsv.gz", "zip_tracker/2026-03-02/tracker.tsv.gz",
                 "zip_tracker/2026-02-23/tracker.tsv.gz"]:
        step = merge_files(spark, base, tracker.filter(F.col("source_file") == name))
    again = merge_files(spark, base, tracker)
    whole = R.upsert_tracker_history(spark, sf001)
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(tuple, step.collect()), key=key) == sorted(map(tuple, whole.collect()), key=key)
    assert again.count() == step.count()
    ledger = spark.read.parquet(f"{base}/merged_files").collect()
    assert len(ledger) == 3
