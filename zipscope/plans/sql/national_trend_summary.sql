-- Trend summary of every ZIP and property type in the newest snapshot.
WITH dated AS (
  SELECT *, regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS d FROM zip_tracker
), newest AS (
  SELECT * FROM dated WHERE d = (SELECT max(d) FROM dated WHERE d <> '')
), src AS (SELECT * FROM newest), win_in AS (
  SELECT PROPERTY_TYPE, REGION, PERIOD_BEGIN,
         CASE WHEN isnan(MEDIAN_SALE_PRICE) THEN NULL ELSE MEDIAN_SALE_PRICE END AS p,
         CASE WHEN isnan(HOMES_SOLD) THEN NULL ELSE HOMES_SOLD END AS h,
         CASE WHEN isnan(INVENTORY) THEN NULL ELSE INVENTORY END AS i
  FROM src WHERE PROPERTY_TYPE IS NOT NULL AND REGION IS NOT NULL AND PERIOD_BEGIN IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY PROPERTY_TYPE, REGION
         ORDER BY PERIOD_BEGIN DESC, p DESC NULLS LAST, h DESC NULLS LAST, i DESC NULLS LAST) AS rn
  FROM win_in
), w AS (SELECT * FROM ranked WHERE rn <= 12),
st AS (
  SELECT PROPERTY_TYPE, REGION, count(*) AS months,
         first(p ORDER BY rn DESC) AS start_price, first(p ORDER BY rn) AS end_price,
         avg(h) AS avg_h, avg(i) AS avg_i
  FROM w GROUP BY PROPERTY_TYPE, REGION
), pc AS (
  SELECT *, CASE WHEN start_price IS NULL OR end_price IS NULL OR start_price = 0 THEN NULL
                 ELSE (end_price - start_price) / start_price * 100 END AS pct
  FROM st
)
SELECT PROPERTY_TYPE AS property_type, replace(REGION, 'Zip Code: ', '') AS zip, months,
       round_even(start_price, 0) + 0.0 AS start_price, round_even(end_price, 0) + 0.0 AS end_price,
       round_even(pct * 10, 0) / 10 + 0.0 AS pct_change,
       round_even(avg_h * 10, 0) / 10 + 0.0 AS avg_homes_sold,
       round_even(avg_i * 10, 0) / 10 + 0.0 AS avg_inventory
FROM pc
