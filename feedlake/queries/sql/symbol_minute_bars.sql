WITH
-- uses parsed_feed
, adds AS (
    SELECT * FROM messages WHERE kind = 'A' AND shares > 0
    QUALIFY line_id = min(line_id) OVER (PARTITION BY line)
)
SELECT stock_symbol, floor(time_ms / 60000)::BIGINT AS minute_of_day,
    arg_min(price, feed_order) AS open_price, max(price) AS high_price, min(price) AS low_price,
    arg_max(price, feed_order) AS close_price, count(*) AS order_count,
    sum(shares)::BIGINT AS total_shares, sum(price * shares) / sum(shares) AS weighted_price
FROM adds GROUP BY ALL
