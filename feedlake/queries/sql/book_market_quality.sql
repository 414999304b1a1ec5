WITH
-- uses order_periods
, quoted AS (
    SELECT stock_symbol, buy_sell_indicator AS side, price, shares,
        greatest(time_ms, 34200000) AS from_ms, least(ended_ms, 57600000) AS to_ms
    FROM order_periods
    WHERE side IN ('B', 'S') AND shares > 0 AND price > 0 AND from_ms < to_ms
),
moments AS (
    SELECT *, lead(ms) OVER (PARTITION BY stock_symbol ORDER BY ms) - ms AS lasts
    FROM (SELECT DISTINCT stock_symbol, unnest([from_ms, to_ms]) AS ms FROM quoted)
),
levels AS (
    SELECT m.*, side, price, sum(shares) AS shares
    FROM moments m
    JOIN quoted q ON q.stock_symbol = m.stock_symbol AND from_ms <= ms AND ms < to_ms
    GROUP BY ALL
),
best AS (
    SELECT stock_symbol, ms, lasts,
        min(price) FILTER (side = 'S') - max(price) FILTER (side = 'B') AS spread,
        arg_max(shares, price) FILTER (side = 'B') AS bid_shares,
        arg_min(shares, price) FILTER (side = 'S') AS ask_shares
    FROM levels GROUP BY ALL
)
SELECT stock_symbol,
    coalesce(sum(lasts) FILTER (spread > 0), 0)::BIGINT AS normal_ms,
    coalesce(sum(lasts) FILTER (spread = 0), 0)::BIGINT AS locked_ms,
    coalesce(sum(lasts) FILTER (spread < 0), 0)::BIGINT AS crossed_ms,
    23400000 - normal_ms - locked_ms - crossed_ms AS unquoted_ms,
    sum(spread * lasts) FILTER (spread > 0) / normal_ms AS mean_spread,
    sum(bid_shares * lasts) FILTER (spread > 0) / normal_ms AS mean_bid_shares,
    sum(ask_shares * lasts) FILTER (spread > 0) / normal_ms AS mean_ask_shares
FROM (SELECT DISTINCT stock_symbol FROM order_periods) LEFT JOIN best USING (stock_symbol)
GROUP BY stock_symbol
