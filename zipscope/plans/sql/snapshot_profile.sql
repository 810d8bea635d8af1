-- Rows, distinct regions and period range per manifest file.
SELECT f.file_name, f.snapshot_date, coalesce(count(t.source_file), 0) AS row_count,
       count(DISTINCT t.REGION) AS zip_count, min(t.PERIOD_BEGIN) AS first_period,
       max(t.PERIOD_BEGIN) AS last_period
FROM tracker_files f LEFT JOIN zip_tracker t ON t.source_file = f.file_name
GROUP BY f.file_name, f.snapshot_date
