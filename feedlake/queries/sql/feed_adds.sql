WITH
-- uses feed_records
SELECT line_id, message_type, message_type_descr, sequence_number, order_reference_number,
    stock_symbol, buy_sell_indicator, shares, price, exchange_code, system_code, quote_id
FROM records WHERE kind = 'A'
