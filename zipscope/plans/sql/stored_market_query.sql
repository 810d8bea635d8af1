-- The latest rows of every watched ZIP, as many as its market asks for.
WITH dated AS (
  SELECT *, regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS d FROM zip_tracker
), kept AS (
  SELECT w.market, w.window_rows, n.REGION, n.PERIOD_BEGIN,
         CASE WHEN isnan(MEDIAN_SALE_PRICE) THEN NULL ELSE MEDIAN_SALE_PRICE END AS MEDIAN_SALE_PRICE,
         CASE WHEN isnan(HOMES_SOLD) THEN NULL ELSE HOMES_SOLD END AS HOMES_SOLD,
         CASE WHEN isnan(INVENTORY) THEN NULL ELSE INVENTORY END AS INVENTORY
  FROM dated n JOIN market_watchlist w
    ON n.STATE_CODE = w.state_code AND contains(lower(n.PARENT_METRO_REGION), lower(w.metro_word))
   AND n.PROPERTY_TYPE = w.property_type
  WHERE n.d = (SELECT max(d) FROM dated WHERE d <> '') AND n.REGION IS NOT NULL AND n.PERIOD_BEGIN IS NOT NULL
)
SELECT market, REGION, PERIOD_BEGIN, MEDIAN_SALE_PRICE, HOMES_SOLD, INVENTORY
FROM kept
QUALIFY row_number() OVER (PARTITION BY market, REGION ORDER BY PERIOD_BEGIN DESC, MEDIAN_SALE_PRICE DESC NULLS LAST,
                           HOMES_SOLD DESC NULLS LAST, INVENTORY DESC NULLS LAST) <= window_rows
