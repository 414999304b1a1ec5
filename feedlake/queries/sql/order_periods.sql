-- uses parsed_feed
-- Each add or modify, with the time at which its order's next line or a clear ends it.
, order_lines AS (
    SELECT *, lead(time_ms) OVER (
        PARTITION BY stock_symbol, order_reference_number ORDER BY feed_order) AS replaced_ms
    FROM messages WHERE kind IN ('A', 'M', 'D')
),
order_periods AS (
    SELECT o.*, least(o.replaced_ms, c.time_ms, 9223372036854775807) AS ended_ms
    FROM order_lines o
    ASOF LEFT JOIN (SELECT * FROM messages WHERE event_code = 'S') c
        ON c.stock_symbol = o.stock_symbol AND c.feed_order > o.feed_order
    WHERE o.kind != 'D'
)
