-- Price of every watched ZIP and month, and its change from the same day a year earlier.
WITH dated AS (
  SELECT *, regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS d FROM zip_tracker
), prices AS (
  SELECT w.market, n.REGION, n.PERIOD_BEGIN,
         max(CASE WHEN isnan(n.MEDIAN_SALE_PRICE) THEN NULL ELSE n.MEDIAN_SALE_PRICE END) AS price
  FROM dated n JOIN market_watchlist w
    ON n.STATE_CODE = w.state_code AND contains(lower(n.PARENT_METRO_REGION), lower(w.metro_word))
   AND n.PROPERTY_TYPE = w.property_type
  WHERE n.d = (SELECT max(d) FROM dated WHERE d <> '') AND n.REGION IS NOT NULL AND n.PERIOD_BEGIN IS NOT NULL
  GROUP BY ALL
)
SELECT p.market, p.REGION, p.PERIOD_BEGIN, replace(p.REGION, 'Zip Code: ', '') AS zip_code,
       p.price AS median_sale_price, a.price AS price_year_ago,
       CASE WHEN a.price <> 0 THEN round_even((p.price - a.price) / a.price * 100 * 10, 0) / 10 + 0.0 END AS price_change_pct_yoy
FROM prices p LEFT JOIN prices a
  ON a.market = p.market AND a.REGION = p.REGION AND year(a.PERIOD_BEGIN) = year(p.PERIOD_BEGIN) - 1
 AND month(a.PERIOD_BEGIN) = month(p.PERIOD_BEGIN) AND day(a.PERIOD_BEGIN) = day(p.PERIOD_BEGIN)
