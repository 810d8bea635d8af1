-- Per raw file: header size, required columns it lacks, data lines, and acceptance.
WITH head AS (
  SELECT file_name,
         list_transform(string_split(regexp_replace(line, '\r$', ''), chr(9)),
                        lambda n: regexp_replace(n, '^"(.*)"$', '\1')) AS names
  FROM tracker_text WHERE line_no = 1
), counts AS (
  SELECT file_name, count(*) FILTER (WHERE line_no > 1) AS data_lines FROM tracker_text GROUP BY file_name
), required AS (
  SELECT ['PERIOD_BEGIN', 'PERIOD_END', 'PERIOD_DURATION', 'REGION_TYPE', 'REGION', 'STATE',
          'STATE_CODE', 'PROPERTY_TYPE', 'MEDIAN_SALE_PRICE', 'MEDIAN_LIST_PRICE', 'MEDIAN_PPSF',
          'MEDIAN_LIST_PPSF', 'HOMES_SOLD', 'PENDING_SALES', 'NEW_LISTINGS', 'INVENTORY',
          'MONTHS_OF_SUPPLY', 'MEDIAN_DOM', 'AVG_SALE_TO_LIST', 'SOLD_ABOVE_LIST',
          'OFF_MARKET_IN_TWO_WEEKS', 'PARENT_METRO_REGION', 'LAST_UPDATED'] AS cols
), checked AS (
  SELECT c.file_name, CAST(coalesce(len(h.names), 0) AS INTEGER) AS header_columns,
         list_sort(list_filter(r.cols, lambda x: NOT list_contains(coalesce(h.names, []), x))) AS missing,
         c.data_lines
  FROM counts c LEFT JOIN head h ON h.file_name = c.file_name, required r
)
SELECT file_name, header_columns, missing, data_lines, len(missing) = 0 AS accepted FROM checked
