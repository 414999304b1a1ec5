WITH
-- uses parsed_feed
SELECT line_id, time_ms, TIMESTAMP '2013-04-03' + to_microseconds(time_ms * 1000) AS date
FROM messages
