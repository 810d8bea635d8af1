-- Entries, blank entries, time range and largest id per (market, model).
SELECT market, model, count(*) AS entries,
       count(*) FILTER (WHERE regexp_full_match(insights, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]*')) AS blank,
       min(generated_at) AS first_at, max(generated_at) AS last_at, max(id) AS max_id
FROM insight_log GROUP BY market, model
