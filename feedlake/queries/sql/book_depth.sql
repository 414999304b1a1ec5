WITH
-- uses order_periods
, levels AS (
    SELECT stock_symbol, buy_sell_indicator AS side, price, sum(shares)::BIGINT AS total_shares,
        count(*) AS order_count
    FROM order_periods
    WHERE time_ms < 43200000 AND ended_ms >= 43200000
        AND buy_sell_indicator IN ('B', 'S') AND shares > 0 AND price > 0
    GROUP BY ALL
)
SELECT stock_symbol, side, (row_number() OVER best_first)::INTEGER AS level_rank, price,
    total_shares, order_count, (sum(total_shares) OVER best_first)::BIGINT AS cumulative_shares
FROM levels
WINDOW best_first AS (PARTITION BY stock_symbol, side ORDER BY if(side = 'B', -price, price))
QUALIFY level_rank <= 5
