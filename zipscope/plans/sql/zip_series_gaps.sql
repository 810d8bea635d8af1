-- Span, distinct periods, missing month starts and staleness per series of the newest snapshot.
WITH dated AS (SELECT *, regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS d FROM zip_tracker),
s AS (
  SELECT * FROM dated WHERE d = (SELECT max(d) FROM dated WHERE d <> '')
    AND REGION IS NOT NULL AND PROPERTY_TYPE IS NOT NULL AND PERIOD_BEGIN IS NOT NULL
), latest AS (SELECT max(PERIOD_BEGIN) AS m FROM s),
g AS (
  SELECT REGION, PROPERTY_TYPE, min(PERIOD_BEGIN) AS first_period, max(PERIOD_BEGIN) AS last_period,
         count(DISTINCT PERIOD_BEGIN) AS periods, list(DISTINCT PERIOD_BEGIN) AS held
  FROM s GROUP BY REGION, PROPERTY_TYPE
)
SELECT REGION, PROPERTY_TYPE, first_period, last_period, periods,
       (SELECT count(*) FROM generate_series(date_trunc('month', first_period)::date,
                                             last_period, INTERVAL 1 MONTH) AS gs(m)
        WHERE gs.m::date > first_period AND gs.m::date < last_period
          AND NOT list_contains(held, gs.m::date)) AS missing,
       CAST((year(l.m) * 12 + month(l.m)) - (year(last_period) * 12 + month(last_period)) AS INTEGER) AS months_behind
FROM g, latest l
