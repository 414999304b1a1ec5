WITH
-- uses parsed_feed
SELECT message_type, sequence_number, order_reference_number, stock_symbol, event_code,
    TIMESTAMP '2013-04-03' + to_microseconds(time_ms * 1000) AS date, auction_time
FROM messages
