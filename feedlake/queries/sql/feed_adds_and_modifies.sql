WITH chosen AS (
    SELECT line_id, split_part(line, ',', 1) AS first_field,
        regexp_replace(first_field, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS trimmed,
        trimmed || line[length(first_field) + 1:] AS respelled
    FROM feed_lines WHERE trimmed IN ('A', 'M')
)
SELECT line_id, first_field AS message_type,
    (SELECT description FROM feed_codes WHERE code_set = 'message_type' AND code = trimmed)
        AS message_type_descr,
    sequence_number, order_reference_number, stock_symbol, buy_sell_indicator, shares, price,
    exchange_code, system_code, quote_id
FROM (
    WITH feed_lines AS (SELECT *, respelled AS line FROM chosen),
-- uses parsed_feed
    SELECT * FROM messages
)
