-- Problem rows per (file, reason): no region, no period, NaN metric, exact repeat within a file.
WITH flags AS (
  SELECT source_file, 'null_region' AS reason FROM zip_tracker WHERE REGION IS NULL
  UNION ALL SELECT source_file, 'null_period' FROM zip_tracker WHERE PERIOD_BEGIN IS NULL
  UNION ALL SELECT source_file, 'nan_metric' FROM zip_tracker
    WHERE coalesce(isnan(MEDIAN_SALE_PRICE) OR isnan(HOMES_SOLD) OR isnan(INVENTORY), false)
), counted AS (
  SELECT source_file, reason, count(*) AS rows FROM flags GROUP BY source_file, reason
), repeats AS (
  SELECT source_file, 'repeated_row' AS reason, sum(n - 1) AS rows
  FROM (SELECT any_value(z.source_file) AS source_file, count(*) AS n FROM zip_tracker z GROUP BY z HAVING count(*) > 1)
  GROUP BY source_file
)
SELECT source_file, reason, rows FROM counted
UNION ALL SELECT source_file, reason, CAST(rows AS BIGINT) FROM repeats WHERE rows > 0
