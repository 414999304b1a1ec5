-- Lines from files have no id, so their text breaks the last ties.
WITH texts_only AS (SELECT line, line AS line_id FROM feed_lines)
SELECT * FROM (
WITH feed_lines AS (SELECT * FROM texts_only),
loaded AS (
    SELECT stock_symbol, count(*) AS loaded_rows,
        list_sort(list_distinct(list(exchange_code_descr))) AS exchanges
    FROM (
-- uses feed_load
    ) GROUP BY stock_symbol
),
resting AS (
    SELECT stock_symbol, count(*) AS n, sum(shares)::BIGINT AS shares
    FROM (
-- uses book_open_orders
    ) GROUP BY stock_symbol
),
lives AS (
    SELECT stock_symbol, count(*) AS n
    FROM (
-- uses order_lifecycles
    ) GROUP BY stock_symbol
),
minutes AS (
    SELECT stock_symbol, count(*) AS n, arg_min(open_price, minute_of_day) AS open_price,
        arg_max(close_price, minute_of_day) AS close_price
    FROM (
-- uses symbol_minute_bars
    ) GROUP BY stock_symbol
),
results AS (
    SELECT stock_symbol, count(*) AS n,
        max(total_imbalance) FILTER (auction_type = 'C') AS closing_imbalance
    FROM (
-- uses auction_final_imbalance
    ) GROUP BY stock_symbol
)
SELECT stock_symbol, loaded_rows, coalesce(resting.n, 0) AS open_orders,
    coalesce(lives.n, 0) AS lifecycles, coalesce(minutes.n, 0) AS bars,
    coalesce(results.n, 0) AS auctions, coalesce(resting.shares, 0) AS open_shares, exchanges,
    open_price, close_price, closing_imbalance
FROM loaded
LEFT JOIN resting USING (stock_symbol) LEFT JOIN lives USING (stock_symbol)
LEFT JOIN minutes USING (stock_symbol) LEFT JOIN results USING (stock_symbol)
)
