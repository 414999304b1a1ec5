WITH
-- uses parsed_feed
, spans AS (
    SELECT stock_symbol, time_ms,
        count(*) OVER (PARTITION BY stock_symbol ORDER BY time_ms RANGE 999 PRECEDING) AS in_span
    FROM messages
)
SELECT stock_symbol, max(in_span) AS peak_lines,
    first(time_ms ORDER BY in_span DESC, time_ms) AS peak_end_ms, count(*) AS total_lines
FROM spans GROUP BY stock_symbol
