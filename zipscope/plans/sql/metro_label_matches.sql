-- (state, metro label) pairs whose label holds 'Miami' in any case, and whether the state is 'FL'.
WITH dated AS (
  SELECT *, regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS d FROM zip_tracker
), newest AS (
  SELECT * FROM dated WHERE d = (SELECT max(d) FROM dated WHERE d <> '')
)
SELECT STATE_CODE, PARENT_METRO_REGION, coalesce(STATE_CODE = 'FL', false) AS matched,
       count(DISTINCT REGION) AS zips, count(*) AS rows
FROM newest WHERE contains(lower(PARENT_METRO_REGION), 'miami')
GROUP BY STATE_CODE, PARENT_METRO_REGION
