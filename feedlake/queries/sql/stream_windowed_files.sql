SELECT date_trunc('minute', received_at) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end, count(*) AS line_count,
    sum(strlen(line))::BIGINT AS line_bytes, min(line) AS min_line, max(line) AS max_line
FROM feed_lines GROUP BY ALL
