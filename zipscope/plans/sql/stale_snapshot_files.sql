-- Files landed after a later-dated file, with the latest-dated earlier landing.
SELECT f.file_name, f.snapshot_date, f.landed_at,
       (SELECT e.file_name FROM tracker_files e
        WHERE e.landed_at < f.landed_at
        ORDER BY e.snapshot_date DESC, e.landed_at ASC LIMIT 1) AS superseded_by
FROM tracker_files f
WHERE EXISTS (SELECT 1 FROM tracker_files e
              WHERE e.landed_at < f.landed_at
                AND e.snapshot_date > f.snapshot_date)
