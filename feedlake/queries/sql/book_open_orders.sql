WITH
-- uses order_periods
SELECT stock_symbol, order_reference_number, buy_sell_indicator, shares, price,
    time_ms AS changed_ms
FROM order_periods WHERE time_ms < 57600000 AND ended_ms >= 57600000
