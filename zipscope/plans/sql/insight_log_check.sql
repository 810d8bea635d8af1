-- Log rows breaking a rule: missing field, blank text, id out of time order, tied time, unknown market.
WITH flagged AS (
  SELECT l.id, l.generated_at, l.market,
         l.generated_at IS NULL OR l.model IS NULL OR l.insights IS NULL AS missing_field,
         coalesce(regexp_full_match(l.insights, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]*'), false) AS blank,
         EXISTS (SELECT 1 FROM insight_log e WHERE e.id < l.id AND e.generated_at > l.generated_at) AS id_out_of_order,
         l.generated_at IS NOT NULL AND (SELECT count(*) FROM insight_log e WHERE e.generated_at = l.generated_at) > 1 AS tied_time,
         l.market IS NOT NULL AND NOT EXISTS (SELECT 1 FROM market_watchlist w WHERE w.market = l.market) AS unknown_market
  FROM insight_log l
)
SELECT * FROM flagged WHERE missing_field OR blank OR id_out_of_order OR tied_time OR unknown_market
