-- The log entry with the latest time, ties to the highest id.
SELECT id, generated_at, insights FROM insight_log ORDER BY generated_at DESC, id DESC LIMIT 1
