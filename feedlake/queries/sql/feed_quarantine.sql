WITH
-- uses parsed_feed
SELECT line_id, file_name, date_trunc('millisecond', received_at) AS failed_at, line,
    fault AS reason
FROM checked_lines WHERE fault != 'other_kind' AND kind != 'V'
