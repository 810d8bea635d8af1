-- Each named market's newest log entry.
SELECT market, id, generated_at, insights FROM (
  SELECT *, row_number() OVER (PARTITION BY market ORDER BY generated_at DESC, id DESC) AS rn
  FROM insight_log WHERE market IS NOT NULL
) WHERE rn = 1
