-- Finding lines, characters and the 3-to-4 check per log entry.
SELECT id,
       CAST(len(list_filter(string_split_regex(coalesce(insights, ''), '\r\n|\r|\n'),
                            lambda x: regexp_matches(x, '^[\s\x{0B}]*(?:[-*\x{2022}]|[0-9]+[.)])[\s\x{0B}]'))) AS INTEGER) AS findings,
       CAST(coalesce(length(insights), 0) AS INTEGER) AS chars,
       len(list_filter(string_split_regex(coalesce(insights, ''), '\r\n|\r|\n'),
                       lambda x: regexp_matches(x, '^[\s\x{0B}]*(?:[-*\x{2022}]|[0-9]+[.)])[\s\x{0B}]'))) BETWEEN 3 AND 4 AS in_range
FROM insight_log
