WITH
-- uses feed_records
SELECT (3 - grouping(exchange_code) - grouping(system_code) - grouping(stock_symbol))::INTEGER
        AS detail_level,
    exchange_code, system_code, stock_symbol,
    if(grouping(exchange_code) = 0, min(exchange_code_descr), NULL) AS exchange_code_descr,
    count(*) FILTER (kind = 'A') AS adds, count(*) FILTER (kind = 'M') AS modifies,
    count(*) FILTER (kind = 'D') AS deletes, count(*) FILTER (kind = 'I') AS imbalances,
    coalesce(sum(shares) FILTER (kind = 'A'), 0)::BIGINT AS added_shares,
    deletes / nullif(adds, 0) AS deletes_per_add
FROM records WHERE kind != 'V' GROUP BY ROLLUP (exchange_code, system_code, stock_symbol)
