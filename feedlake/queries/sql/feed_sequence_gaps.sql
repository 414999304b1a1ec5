WITH
-- uses parsed_feed
, neighbours AS (
    SELECT file_name, sequence_number::HUGEINT AS seen,
        lead(sequence_number) OVER (PARTITION BY file_name ORDER BY sequence_number) AS next_seen
    FROM messages
)
SELECT file_name, (seen + 1)::BIGINT AS first_missing, next_seen - 1 AS last_missing,
    TRY_CAST(next_seen - seen - 1 AS BIGINT) AS missing_count
FROM neighbours WHERE next_seen - seen > 1
