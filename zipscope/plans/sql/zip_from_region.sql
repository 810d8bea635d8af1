-- Distinct region labels with their display ZIP text and row counts.
SELECT REGION, replace(REGION, 'Zip Code: ', '') AS zip, count(*) AS rows
FROM zip_tracker WHERE REGION IS NOT NULL GROUP BY REGION
