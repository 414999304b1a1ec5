WITH
-- uses parsed_feed
, last_orders AS (
    SELECT * FROM messages WHERE kind IN ('A', 'M')
    QUALIFY feed_order = max(feed_order) OVER (PARTITION BY stock_symbol, time_ms)
)
SELECT i.line_id, i.stock_symbol, i.time_ms, i.price AS auction_price, o.price AS order_price,
    o.order_reference_number, i.time_ms - o.time_ms AS age_ms
FROM (SELECT * FROM messages WHERE kind = 'I') i
ASOF LEFT JOIN last_orders o ON o.stock_symbol = i.stock_symbol AND o.time_ms <= i.time_ms
