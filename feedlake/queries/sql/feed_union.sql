WITH
-- uses feed_records
SELECT line_id, message_type, message_type_descr, sequence_number, order_reference_number,
    stock_symbol, buy_sell_indicator, shares, price, exchange_code, system_code, quote_id,
    auction_type, auction_time,
    CASE WHEN kind = 'I' THEN market_imbalance END AS market_imbalance,
    CASE WHEN kind = 'I' THEN total_imbalance END AS total_imbalance
FROM records WHERE kind != 'V'
