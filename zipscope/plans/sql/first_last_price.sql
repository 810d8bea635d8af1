-- Oldest and newest window row per region of the default market.
WITH dated AS (
  SELECT *, regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS d FROM zip_tracker
), newest AS (
  SELECT * FROM dated WHERE d = (SELECT max(d) FROM dated WHERE d <> '')
), mkt AS (
  SELECT * FROM newest
  WHERE STATE_CODE = 'FL' AND contains(lower(PARENT_METRO_REGION), 'miami')
), win_in AS (
  SELECT REGION, PERIOD_BEGIN,
         CASE WHEN isnan(MEDIAN_SALE_PRICE) THEN NULL ELSE MEDIAN_SALE_PRICE END AS p,
         CASE WHEN isnan(HOMES_SOLD) THEN NULL ELSE HOMES_SOLD END AS h,
         CASE WHEN isnan(INVENTORY) THEN NULL ELSE INVENTORY END AS i
  FROM mkt
  WHERE PROPERTY_TYPE = 'All Residential' AND REGION IS NOT NULL AND PERIOD_BEGIN IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY REGION
         ORDER BY PERIOD_BEGIN DESC, p DESC NULLS LAST, h DESC NULLS LAST, i DESC NULLS LAST) AS rn
  FROM win_in
), w AS (
  SELECT * FROM ranked WHERE rn <= 12
), st AS (
  SELECT REGION, count(*) AS months,
         first(PERIOD_BEGIN ORDER BY rn DESC) AS start_period,
         first(PERIOD_BEGIN ORDER BY rn) AS end_period,
         first(p ORDER BY rn DESC) AS start_price, first(p ORDER BY rn) AS end_price,
         first(h ORDER BY rn) AS last_h, first(i ORDER BY rn) AS last_i,
         avg(h) AS avg_h, avg(i) AS avg_i
  FROM w GROUP BY REGION
), pc AS (
  SELECT *, CASE WHEN start_price IS NULL OR end_price IS NULL OR start_price = 0 THEN NULL
                 ELSE (end_price - start_price) / start_price * 100 END AS pct
  FROM st
)
SELECT REGION, start_period, end_period, start_price, end_price FROM pc
