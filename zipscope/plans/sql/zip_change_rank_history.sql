-- Each ZIP's rank by rounded window change in every snapshot file's summary of the default market.
WITH mkt AS (
  SELECT * FROM zip_tracker
  WHERE STATE_CODE = 'FL' AND contains(lower(PARENT_METRO_REGION), 'miami')
), win_in AS (
  SELECT source_file, REGION, PERIOD_BEGIN,
         CASE WHEN isnan(MEDIAN_SALE_PRICE) THEN NULL ELSE MEDIAN_SALE_PRICE END AS p,
         CASE WHEN isnan(HOMES_SOLD) THEN NULL ELSE HOMES_SOLD END AS h,
         CASE WHEN isnan(INVENTORY) THEN NULL ELSE INVENTORY END AS i
  FROM mkt
  WHERE PROPERTY_TYPE = 'All Residential' AND REGION IS NOT NULL AND PERIOD_BEGIN IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, REGION
         ORDER BY PERIOD_BEGIN DESC, p DESC NULLS LAST, h DESC NULLS LAST, i DESC NULLS LAST) AS rn
  FROM win_in
), w AS (SELECT * FROM ranked WHERE rn <= 12),
st AS (
  SELECT source_file, REGION, count(*) AS months,
         first(p ORDER BY rn DESC) AS start_price, first(p ORDER BY rn) AS end_price,
         avg(h) AS avg_h, avg(i) AS avg_i
  FROM w GROUP BY source_file, REGION
), pc AS (
  SELECT *, CASE WHEN start_price IS NULL OR end_price IS NULL OR start_price = 0 THEN NULL
                 ELSE (end_price - start_price) / start_price * 100 END AS pct
  FROM st
), summary AS (
SELECT pc.source_file, f.snapshot_date, replace(REGION, 'Zip Code: ', '') AS zip, months,
       round_even(start_price, 0) + 0.0 AS start_price, round_even(end_price, 0) + 0.0 AS end_price,
       round_even(pct * 10, 0) / 10 + 0.0 AS pct_change,
       round_even(avg_h * 10, 0) / 10 + 0.0 AS avg_homes_sold,
       round_even(avg_i * 10, 0) / 10 + 0.0 AS avg_inventory
FROM pc LEFT JOIN tracker_files f ON f.file_name = pc.source_file
)
SELECT source_file, snapshot_date, zip, pct_change,
       CAST(rank() OVER (PARTITION BY source_file ORDER BY pct_change DESC) AS INTEGER) AS rank
FROM summary WHERE pct_change IS NOT NULL
