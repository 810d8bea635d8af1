-- Rows of the newest-dated snapshot file, as stored.
WITH dated AS (
  SELECT *, regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS d FROM zip_tracker
), newest AS (
  SELECT * FROM dated WHERE d = (SELECT max(d) FROM dated WHERE d <> '')
)
SELECT source_file, PERIOD_BEGIN, PERIOD_END, PERIOD_DURATION, REGION_TYPE, REGION, STATE, STATE_CODE,
       PROPERTY_TYPE, MEDIAN_SALE_PRICE, MEDIAN_LIST_PRICE, MEDIAN_PPSF, MEDIAN_LIST_PPSF, HOMES_SOLD,
       PENDING_SALES, NEW_LISTINGS, INVENTORY, MONTHS_OF_SUPPLY, MEDIAN_DOM, AVG_SALE_TO_LIST,
       SOLD_ABOVE_LIST, OFF_MARKET_IN_TWO_WEEKS, PARENT_METRO_REGION, LAST_UPDATED
FROM newest
