WITH
-- uses parsed_feed
, uses AS (
    UNPIVOT (
        SELECT kind AS message_type, exchange_code, buy_sell_indicator, system_code, quote_id,
            auction_type, event_code
        FROM messages
    ) ON COLUMNS(*) INTO NAME code_set VALUE code
)
SELECT code_set, code, description, coalesce(line_count, 0) AS line_count
FROM (SELECT code_set, code, count(*) AS line_count FROM uses GROUP BY ALL)
FULL JOIN feed_codes USING (code_set, code)
