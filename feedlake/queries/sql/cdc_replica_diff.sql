WITH b AS (
    SELECT id, count(*) AS n, list_sort(list(COLUMNS(* EXCLUDE id))) AS "\0"
    FROM (SELECT *, r AS whole FROM position_replica r) GROUP BY id
),
a AS (
    SELECT id, count(*) AS n, list_sort(list(COLUMNS(* EXCLUDE id))) AS "\0"
    FROM (SELECT *, r AS whole FROM position_snapshot r) GROUP BY id
)
SELECT coalesce(b.id, a.id) AS id, coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after,
    CASE WHEN b.n > 0 AND a.n > 0 THEN concat_ws(',',
        if(b.account_id IS DISTINCT FROM a.account_id, 'account_id', NULL),
        if(b.stock_symbol IS DISTINCT FROM a.stock_symbol, 'stock_symbol', NULL),
        if(b.shares IS DISTINCT FROM a.shares, 'shares', NULL),
        if(b.avg_price IS DISTINCT FROM a.avg_price, 'avg_price', NULL),
        if(b.status IS DISTINCT FROM a.status, 'status', NULL),
        if(b.memo IS DISTINCT FROM a.memo, 'memo', NULL),
        if(b._metadata_timestamp IS DISTINCT FROM a._metadata_timestamp,
            '_metadata_timestamp', NULL),
        if(b._metadata_deleted IS DISTINCT FROM a._metadata_deleted,
            '_metadata_deleted', NULL))
    END AS changed_columns,
    if(b.n IS NULL, 'inserted', if(a.n IS NULL, 'deleted', 'updated')) AS action
FROM b FULL JOIN a ON b.id IS NOT DISTINCT FROM a.id
WHERE b.whole IS DISTINCT FROM a.whole
