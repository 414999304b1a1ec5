WITH
-- uses parsed_feed
SELECT DISTINCT stock_symbol, order_reference_number, a.time_ms AS added_ms,
    d.time_ms AS deleted_ms, d.time_ms - a.time_ms AS lifetime_ms
FROM messages a JOIN messages d USING (stock_symbol, order_reference_number)
WHERE a.kind = 'A' AND d.kind = 'D' AND d.time_ms - a.time_ms BETWEEN 0 AND 1000
