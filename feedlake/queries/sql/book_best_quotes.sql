WITH
-- uses order_periods
, levels AS (
    SELECT stock_symbol, minute_of_day, buy_sell_indicator AS side, price,
        sum(shares)::BIGINT AS shares
    FROM order_periods
    JOIN range(571, 961) minutes(minute_of_day)
        ON time_ms < minute_of_day * 60000 AND ended_ms >= minute_of_day * 60000
    WHERE buy_sell_indicator IN ('B', 'S') AND shares > 0 AND price > 0
    GROUP BY ALL
)
SELECT stock_symbol, minute_of_day::INTEGER AS minute_of_day,
    max(price) FILTER (side = 'B') AS bid_price,
    arg_max(shares, price) FILTER (side = 'B') AS bid_shares,
    min(price) FILTER (side = 'S') AS ask_price,
    arg_min(shares, price) FILTER (side = 'S') AS ask_shares
FROM levels GROUP BY ALL
