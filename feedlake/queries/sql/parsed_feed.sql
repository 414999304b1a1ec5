-- The feed's lines with their fields and fault, and the well-formed ones as messages.
split_lines AS (
    SELECT *, left(line, 1) AS kind, string_split(rtrim(line, ','), ',') AS f FROM feed_lines
),
texts AS (
    SELECT *, 12 AS needed, f[3] AS order_text, f[4] AS exchange_code, f[5] AS buy_sell_indicator,
        f[6] AS shares_text, f[7] AS stock_symbol, f[8] AS price_text, f[9] AS seconds,
        f[10] AS millis, f[11] AS system_code, f[12] AS quote_id
    FROM split_lines WHERE kind = 'A'
    UNION ALL BY NAME
    SELECT *, 12 AS needed, f[3] AS order_text, f[4] AS shares_text, f[5] AS price_text,
        f[6] AS seconds, f[7] AS millis, f[8] AS stock_symbol, f[9] AS exchange_code,
        f[10] AS system_code, f[11] AS quote_id, f[12] AS buy_sell_indicator
    FROM split_lines WHERE kind = 'M'
    UNION ALL BY NAME
    SELECT *, 10 AS needed, f[3] AS order_text, f[4] AS seconds, f[5] AS millis,
        f[6] AS stock_symbol, f[7] AS exchange_code, f[8] AS system_code, f[9] AS quote_id,
        f[10] AS buy_sell_indicator
    FROM split_lines WHERE kind = 'D'
    UNION ALL BY NAME
    SELECT *, 13 AS needed, f[3] AS stock_symbol, f[4] AS price_text, f[5] AS shares_text,
        f[6] AS total_text, f[7] AS seconds, f[8] AS millis, f[9] AS market_text,
        f[10] AS auction_type, f[11] AS auction_text, f[12] AS exchange_code, f[13] AS system_code
    FROM split_lines WHERE kind = 'I'
    UNION ALL BY NAME
    SELECT *, 8 AS needed, f[3] AS expected_sequence_number, f[4] AS seconds, f[5] AS millis,
        f[6] AS event_code, f[7] AS system_code, f[8] AS stock_symbol
    FROM split_lines WHERE kind = 'V'
    UNION ALL BY NAME
    SELECT * FROM split_lines WHERE kind NOT IN ('A', 'M', 'D', 'I', 'V')
),
checked_lines AS MATERIALIZED (
    SELECT *, CASE
        WHEN line = '' THEN 'empty'
        WHEN needed IS NULL THEN 'other_kind'
        WHEN len(f) < needed THEN 'too_few_fields'
        WHEN len([x FOR x IN [f[2], order_text, shares_text, seconds, millis]
                IF NOT regexp_full_match(x, '[+-]?[0-9]+')]) > 0
            OR len([x FOR x IN [f[2], order_text]
                IF x IS NOT NULL AND TRY_CAST(x AS BIGINT) IS NULL]) > 0
            OR len([x FOR x IN [shares_text, seconds, millis]
                IF x IS NOT NULL AND TRY_CAST(x AS INTEGER) IS NULL]) > 0
            OR len([x FOR x IN [price_text, total_text, market_text] IF x IS NOT NULL AND NOT (
                regexp_full_match(x, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND coalesce(isfinite(TRY_CAST(x AS FLOAT)), false))]) > 0
            THEN 'bad_number'
        WHEN length(auction_text) IN (3, 4)
            AND NOT regexp_full_match(lpad(auction_text, 4, '0'), '([01][0-9]|2[0-3])[0-5][0-9]')
            THEN 'bad_auction_time'
    END AS fault
    FROM texts
),
decimals AS (
    SELECT text, arg_min(rounded::DOUBLE, digits) AS shortest
    FROM (
        SELECT *, printf('%.' || digits || 'g', TRY_CAST(text AS FLOAT)::DOUBLE) AS rounded
        FROM (SELECT DISTINCT unnest([price_text, total_text, market_text]) AS text FROM texts),
            unnest(range(1, 10)) precisions(digits)
    )
    WHERE TRY_CAST(rounded AS FLOAT) = TRY_CAST(text AS FLOAT) GROUP BY text
),
messages AS MATERIALIZED (
    SELECT *, f[1] AS message_type, f[2]::BIGINT AS sequence_number,
        order_text::BIGINT AS order_reference_number, shares_text::BIGINT AS shares,
        (SELECT shortest FROM decimals WHERE text = price_text) AS price,
        (SELECT shortest FROM decimals WHERE text = total_text) AS total_imbalance,
        (SELECT shortest FROM decimals WHERE text = market_text) AS market_imbalance,
        seconds::BIGINT * 1000 + millis::BIGINT AS time_ms,
        CASE WHEN length(auction_text) IN (3, 4)
                THEN strptime('2013-04-03 ' || lpad(auction_text, 4, '0'), '%Y-%m-%d %H%M')
            WHEN kind = 'I' THEN TIMESTAMP '2013-04-03'
        END AS auction_time,
        row_number() OVER (
            ORDER BY seconds::BIGINT * 1000 + millis::BIGINT, f[2]::BIGINT, line_id) AS feed_order
    FROM checked_lines WHERE fault IS NULL
)
