-- Per (market, region): matching newest rows and the number of markets holding the region.
WITH dated AS (
  SELECT *, regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS d FROM zip_tracker
), newest AS (
  SELECT * FROM dated WHERE d = (SELECT max(d) FROM dated WHERE d <> '')
), tagged AS (
  SELECT w.market, w.property_type AS wt, w.window_rows AS wn, n.*
  FROM newest n JOIN market_watchlist w
    ON n.STATE_CODE = w.state_code AND contains(lower(n.PARENT_METRO_REGION), lower(w.metro_word))
)
SELECT market, REGION, count(*) AS rows, count(*) OVER (PARTITION BY REGION) AS markets
FROM tagged WHERE REGION IS NOT NULL GROUP BY market, REGION
