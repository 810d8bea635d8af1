-- (file, region, type, period) keys held by more than one row, with distinct row counts.
SELECT source_file, REGION, PROPERTY_TYPE, PERIOD_BEGIN, count(*) AS rows,
       count(DISTINCT t) AS distinct_rows
FROM (SELECT source_file, REGION, PROPERTY_TYPE, PERIOD_BEGIN, z AS t FROM zip_tracker z)
WHERE REGION IS NOT NULL AND PROPERTY_TYPE IS NOT NULL AND PERIOD_BEGIN IS NOT NULL
GROUP BY source_file, REGION, PROPERTY_TYPE, PERIOD_BEGIN
HAVING count(*) > 1
