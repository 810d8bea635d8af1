-- Five highest and five lowest rounded window changes per watched market.
WITH dated AS (
  SELECT *, regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS d FROM zip_tracker
), newest AS (
  SELECT * FROM dated WHERE d = (SELECT max(d) FROM dated WHERE d <> '')
), tagged AS (
  SELECT w.market, w.property_type AS wt, w.window_rows AS wn, n.*
  FROM newest n JOIN market_watchlist w
    ON n.STATE_CODE = w.state_code AND contains(lower(n.PARENT_METRO_REGION), lower(w.metro_word))
), win_in AS (
  SELECT market, wn, REGION, PERIOD_BEGIN,
         CASE WHEN isnan(MEDIAN_SALE_PRICE) THEN NULL ELSE MEDIAN_SALE_PRICE END AS p,
         CASE WHEN isnan(HOMES_SOLD) THEN NULL ELSE HOMES_SOLD END AS h,
         CASE WHEN isnan(INVENTORY) THEN NULL ELSE INVENTORY END AS i
  FROM tagged WHERE PROPERTY_TYPE = wt AND REGION IS NOT NULL AND PERIOD_BEGIN IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY market, REGION
         ORDER BY PERIOD_BEGIN DESC, p DESC NULLS LAST, h DESC NULLS LAST, i DESC NULLS LAST) AS rn
  FROM win_in
), w AS (SELECT * FROM ranked WHERE rn <= wn),
st AS (
  SELECT market, REGION, count(*) AS months,
         first(p ORDER BY rn DESC) AS start_price, first(p ORDER BY rn) AS end_price,
         first(h ORDER BY rn) AS last_h, first(i ORDER BY rn) AS last_i, avg(h) AS avg_h, avg(i) AS avg_i
  FROM w GROUP BY market, REGION
), pc AS (
  SELECT *, CASE WHEN start_price IS NULL OR end_price IS NULL OR start_price = 0 THEN NULL
                 ELSE (end_price - start_price) / start_price * 100 END AS pct
  FROM st
), s AS (
  SELECT market, REGION, replace(REGION, 'Zip Code: ', '') AS zip,
         round_even(pct * 10, 0) / 10 + 0.0 AS pct_change, round_even(end_price, 0) + 0.0 AS end_price
  FROM pc WHERE pct IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY market ORDER BY pct_change DESC, zip, REGION) AS up,
            row_number() OVER (PARTITION BY market ORDER BY pct_change ASC, zip, REGION) AS down
  FROM s
)
SELECT market, 'up' AS direction, CAST(up AS INTEGER) AS rank, zip, pct_change, end_price FROM r WHERE up <= 5
UNION ALL
SELECT market, 'down', CAST(down AS INTEGER), zip, pct_change, end_price FROM r WHERE down <= 5
