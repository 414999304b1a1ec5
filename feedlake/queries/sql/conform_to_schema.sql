SELECT account_id, stock_symbol, id::VARCHAR AS id, shares::DOUBLE AS shares, status,
    NULL::VARCHAR AS custodian
FROM position_replica WHERE account_id IS NOT NULL AND stock_symbol IS NOT NULL
