WITH
-- uses parsed_feed
SELECT stock_symbol, order_reference_number,
    count(DISTINCT line) FILTER (kind = 'A') AS adds,
    count(DISTINCT line) FILTER (kind = 'M') AS modifies,
    count(DISTINCT line) FILTER (kind = 'D') AS deletes,
    min(time_ms) FILTER (kind = 'A') AS added_ms,
    min(time_ms) FILTER (kind = 'D') AS deleted_ms,
    CASE WHEN deleted_ms >= added_ms THEN deleted_ms - added_ms END AS lifetime_ms,
    arg_min(shares, feed_order) FILTER (kind = 'A') AS first_shares,
    arg_max(shares, feed_order) FILTER (kind != 'D') AS last_shares,
    arg_max(price, feed_order) FILTER (kind != 'D') AS last_price
FROM messages WHERE kind IN ('A', 'M', 'D') GROUP BY stock_symbol, order_reference_number
