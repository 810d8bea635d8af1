-- Distinct regions and rows per metro label in the newest snapshot.
WITH dated AS (SELECT *, regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS d FROM zip_tracker)
SELECT PARENT_METRO_REGION AS metro, count(DISTINCT REGION) AS zip_count, count(*) AS rows
FROM dated WHERE d = (SELECT max(d) FROM dated WHERE d <> '') AND PARENT_METRO_REGION IS NOT NULL
GROUP BY PARENT_METRO_REGION
