WITH stored AS (
-- uses cdc_merge
),
newest AS (
    SELECT * EXCLUDE (change_id, _ingest_date, log)
    FROM (SELECT *, 0 AS log FROM position_staging UNION ALL SELECT *, 1 FROM position_batch) c
    WHERE (_ingest_date IS NULL OR _ingest_date >= DATE '2013-03-31')
        AND EXISTS (SELECT 1 FROM position_batch b WHERE b.id IS NOT DISTINCT FROM c.id)
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY _metadata_timestamp DESC NULLS LAST,
        _metadata_deleted NULLS FIRST, change_id DESC, log DESC)
),
merged AS (
    SELECT r.* FROM stored r
    WHERE NOT EXISTS (
        SELECT 1 FROM newest c WHERE c.id = r.id AND r._metadata_timestamp <= c._metadata_timestamp)
    UNION ALL
    SELECT c.* FROM stored r
    JOIN newest c ON c.id = r.id AND r._metadata_timestamp <= c._metadata_timestamp
    WHERE c._metadata_deleted IS NOT TRUE
    UNION ALL
    SELECT c.* FROM newest c
    WHERE NOT c._metadata_deleted AND NOT EXISTS (SELECT 1 FROM stored r WHERE r.id = c.id)
)
SELECT *, coalesce(id & 63, -1)::INTEGER AS bucket,
    coalesce(id & 63, -1) IN (SELECT coalesce(id & 63, -1) FROM position_batch) AS touched
FROM merged
