-- Per watched market: rows, regions, regions of its type, emptiness and shared regions.
WITH dated AS (
  SELECT *, regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS d FROM zip_tracker
), newest AS (
  SELECT * FROM dated WHERE d = (SELECT max(d) FROM dated WHERE d <> '')
), tagged AS (
  SELECT w.market, w.property_type AS wt, w.window_rows AS wn, n.*
  FROM newest n JOIN market_watchlist w
    ON n.STATE_CODE = w.state_code AND contains(lower(n.PARENT_METRO_REGION), lower(w.metro_word))
), per_region AS (
  SELECT market, REGION, bool_or(coalesce(PROPERTY_TYPE = wt, false)) AS typed
  FROM tagged WHERE REGION IS NOT NULL GROUP BY market, REGION
), shared AS (
  SELECT *, count(*) OVER (PARTITION BY REGION) AS k FROM per_region
)
SELECT w.market,
       coalesce((SELECT count(*) FROM tagged t WHERE t.market = w.market), 0) AS rows,
       coalesce((SELECT count(*) FROM shared s WHERE s.market = w.market), 0) AS zips,
       coalesce((SELECT count(*) FROM shared s WHERE s.market = w.market AND s.typed), 0) AS typed_zips,
       coalesce((SELECT count(*) FROM shared s WHERE s.market = w.market), 0) = 0 AS empty,
       coalesce((SELECT count(*) FROM shared s WHERE s.market = w.market AND s.k > 1), 0) AS shared_zips
FROM market_watchlist w
