WITH
-- uses feed_records
SELECT stock_symbol, auction_type, auction_type_descr, count(DISTINCT line) OVER auction AS updates,
    time_ms, price, shares, total_imbalance, market_imbalance, auction_time,
    max(abs(total_imbalance)) OVER auction AS peak_imbalance
FROM records WHERE kind = 'I'
WINDOW auction AS (PARTITION BY stock_symbol, auction_type)
QUALIFY feed_order = max(feed_order) OVER auction
