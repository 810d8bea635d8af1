-- The default market's rows of the newest snapshot, NaN read as NULL.
WITH dated AS (
  SELECT *, regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS d FROM zip_tracker
), newest AS (
  SELECT * FROM dated WHERE d = (SELECT max(d) FROM dated WHERE d <> '')
)
SELECT PERIOD_BEGIN, PERIOD_END, PERIOD_DURATION, REGION_TYPE, REGION, STATE, STATE_CODE, PROPERTY_TYPE,
       CASE WHEN isnan(MEDIAN_SALE_PRICE) THEN NULL ELSE MEDIAN_SALE_PRICE END AS MEDIAN_SALE_PRICE,
       CASE WHEN isnan(MEDIAN_LIST_PRICE) THEN NULL ELSE MEDIAN_LIST_PRICE END AS MEDIAN_LIST_PRICE,
       CASE WHEN isnan(MEDIAN_PPSF) THEN NULL ELSE MEDIAN_PPSF END AS MEDIAN_PPSF,
       CASE WHEN isnan(MEDIAN_LIST_PPSF) THEN NULL ELSE MEDIAN_LIST_PPSF END AS MEDIAN_LIST_PPSF,
       CASE WHEN isnan(HOMES_SOLD) THEN NULL ELSE HOMES_SOLD END AS HOMES_SOLD,
       CASE WHEN isnan(PENDING_SALES) THEN NULL ELSE PENDING_SALES END AS PENDING_SALES,
       CASE WHEN isnan(NEW_LISTINGS) THEN NULL ELSE NEW_LISTINGS END AS NEW_LISTINGS,
       CASE WHEN isnan(INVENTORY) THEN NULL ELSE INVENTORY END AS INVENTORY,
       CASE WHEN isnan(MONTHS_OF_SUPPLY) THEN NULL ELSE MONTHS_OF_SUPPLY END AS MONTHS_OF_SUPPLY,
       CASE WHEN isnan(MEDIAN_DOM) THEN NULL ELSE MEDIAN_DOM END AS MEDIAN_DOM,
       CASE WHEN isnan(AVG_SALE_TO_LIST) THEN NULL ELSE AVG_SALE_TO_LIST END AS AVG_SALE_TO_LIST,
       CASE WHEN isnan(SOLD_ABOVE_LIST) THEN NULL ELSE SOLD_ABOVE_LIST END AS SOLD_ABOVE_LIST,
       CASE WHEN isnan(OFF_MARKET_IN_TWO_WEEKS) THEN NULL ELSE OFF_MARKET_IN_TWO_WEEKS END AS OFF_MARKET_IN_TWO_WEEKS,
       PARENT_METRO_REGION, LAST_UPDATED
FROM newest WHERE STATE_CODE = 'FL' AND contains(lower(PARENT_METRO_REGION), 'miami')
