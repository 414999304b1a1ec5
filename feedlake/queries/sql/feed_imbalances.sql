WITH
-- uses feed_records
SELECT line_id, message_type, message_type_descr, sequence_number, stock_symbol, shares, price,
    exchange_code, system_code, auction_type, auction_time, market_imbalance, total_imbalance
FROM records WHERE kind = 'I'
