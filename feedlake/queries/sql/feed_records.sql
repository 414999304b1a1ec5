-- uses parsed_feed
-- Each message with descriptions and zeros for absent amounts, and the loaded feed table.
, records AS (
    SELECT m.* REPLACE (
            coalesce(shares, 0) AS shares, coalesce(price, 0) AS price,
            coalesce(market_imbalance, 0) AS market_imbalance,
            coalesce(total_imbalance, 0) AS total_imbalance),
        (SELECT min(description) FROM feed_codes
            WHERE code_set = 'message_type' AND code = m.kind) AS message_type_descr,
        (SELECT min(description) FROM feed_codes
            WHERE code_set = 'exchange_code' AND code = m.exchange_code) AS exchange_code_descr,
        (SELECT min(description) FROM feed_codes
            WHERE code_set = 'buy_sell_indicator' AND code = m.buy_sell_indicator) AS buy_sell_indicator_descr,
        (SELECT min(description) FROM feed_codes
            WHERE code_set = 'system_code' AND code = m.system_code) AS system_code_descr,
        (SELECT min(description) FROM feed_codes
            WHERE code_set = 'quote_id' AND code = m.quote_id) AS quote_id_descr,
        (SELECT min(description) FROM feed_codes
            WHERE code_set = 'event_code' AND code = m.event_code) AS event_code_descr,
        (SELECT min(description) FROM feed_codes
            WHERE code_set = 'auction_type' AND code = m.auction_type) AS auction_type_descr
    FROM messages m
),
feed_table AS (
    SELECT message_type, message_type_descr, sequence_number, order_reference_number,
        exchange_code, exchange_code_descr, buy_sell_indicator, buy_sell_indicator_descr, shares,
        stock_symbol, price, TIMESTAMP '2013-04-03' AS date, system_code, system_code_descr,
        quote_id, quote_id_descr, event_code, event_code_descr, expected_sequence_number,
        auction_type, auction_type_descr, auction_time, market_imbalance, total_imbalance
    FROM records WHERE kind != 'V'
)
