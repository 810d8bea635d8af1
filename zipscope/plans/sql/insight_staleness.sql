-- Per watched market: newest insight time and its lag behind the newest snapshot date.
WITH newest AS (
  SELECT max(CAST(nullif(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE)) AS d FROM zip_tracker
), latest AS (
  SELECT market, generated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY market ORDER BY generated_at DESC, id DESC) AS rn
    FROM insight_log WHERE market IS NOT NULL) WHERE rn = 1
)
SELECT w.market, l.generated_at AS newest_insight_at, n.d AS newest_snapshot,
       CAST(datediff('day', CAST(l.generated_at AT TIME ZONE 'UTC' AS DATE), n.d) AS INTEGER) AS days_behind
FROM market_watchlist w LEFT JOIN latest l ON l.market = w.market, newest n
