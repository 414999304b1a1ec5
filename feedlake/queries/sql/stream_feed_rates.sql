WITH
-- uses parsed_feed
, windowed AS (
    SELECT c.channel, c.fault,
        epoch_us(c.received_at) - epoch_us(TIMESTAMP '2013-04-03') - m.time_ms * 1000 AS delay,
        date_trunc('minute', c.received_at) - to_minutes(unnest(range(5))) AS window_start
    FROM checked_lines c LEFT JOIN messages m USING (line_id)
)
SELECT channel, window_start, count(*) AS line_count,
    count(*) FILTER (fault != 'other_kind') AS bad_lines,
    count(*) FILTER (delay > 1000000) AS late_lines
FROM windowed GROUP BY ALL
