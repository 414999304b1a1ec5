WITH
-- uses parsed_feed
SELECT file_name, count(*) AS total_lines,
    count(*) FILTER (fault IS NULL AND kind != 'V') AS loaded_lines,
    count(*) FILTER (fault != 'other_kind' AND kind != 'V') AS bad_lines,
    count(*) FILTER (kind = 'V') AS system_lines,
    count(*) FILTER (fault = 'other_kind') AS unknown_lines,
    coalesce(sum(TRY_CAST(shares_text AS BIGINT)) FILTER (fault IS NULL), 0)::BIGINT
        AS loaded_shares,
    count(*) - count(DISTINCT line) AS repeated_lines
FROM checked_lines GROUP BY file_name
