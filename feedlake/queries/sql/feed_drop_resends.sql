WITH
-- uses parsed_feed
SELECT file_name, sequence_number, first(line_id ORDER BY received_at, line_id) AS line_id,
    first(line ORDER BY received_at, line_id) AS line, count(*) AS copies,
    count(DISTINCT line) > 1 AS texts_differ
FROM messages GROUP BY file_name, sequence_number
