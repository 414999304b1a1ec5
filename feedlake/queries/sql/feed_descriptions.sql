WITH
-- uses feed_records
SELECT line_id, message_type_descr, exchange_code_descr, buy_sell_indicator_descr,
    system_code_descr, quote_id_descr, event_code_descr, auction_type_descr
FROM records
