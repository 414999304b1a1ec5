WITH latest AS (
    SELECT * FROM position_staging WHERE _ingest_date IS NULL OR _ingest_date >= DATE '2013-03-29'
    QUALIFY 1 = row_number() OVER (PARTITION BY account_id, stock_symbol
        ORDER BY _metadata_timestamp DESC NULLS LAST, _metadata_deleted NULLS FIRST, change_id DESC)
)
SELECT r.* FROM position_replica r
ANTI JOIN latest c ON c.account_id = r.account_id AND c.stock_symbol = r.stock_symbol
    AND r._metadata_timestamp <= c._metadata_timestamp
UNION ALL
SELECT r.* REPLACE (c.shares AS shares, c._metadata_timestamp AS _metadata_timestamp,
    c._metadata_deleted AS _metadata_deleted)
FROM position_replica r
JOIN latest c ON c.account_id = r.account_id AND c.stock_symbol = r.stock_symbol
    AND r._metadata_timestamp <= c._metadata_timestamp
WHERE c._metadata_deleted IS NOT TRUE
UNION ALL
SELECT NULL, account_id, stock_symbol, shares, NULL, NULL, NULL, _metadata_timestamp, false
FROM latest ANTI JOIN position_replica USING (account_id, stock_symbol)
WHERE NOT _metadata_deleted
