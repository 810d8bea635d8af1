"""Price bands add up to the snapshot rows they count."""

from collections import Counter

from zipscope.plans import queries as Q


def test_price_bands(spark, sf001):
    prices = [(r.market, r.median_sale_price) for r in Q.watchlist_zip_snapshot(spark, sf001).collect() if r.median_sale_price is not None]
    expected = Counter((m, int(p // 100_000) * 100_000) for m, p in prices)
    got = Q.market_price_band_counts(spark, sf001).collect()
    assert {(r.market, r.band_from): r.zips for r in got} == expected
    assert all(r.band_to == r.band_from + 100_000 for r in got)
