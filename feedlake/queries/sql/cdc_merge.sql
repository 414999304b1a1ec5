WITH latest AS (
-- uses cdc_latest
)
SELECT r.* FROM position_replica r
WHERE NOT EXISTS (
    SELECT 1 FROM latest c WHERE c.id = r.id AND r._metadata_timestamp <= c._metadata_timestamp)
UNION ALL
SELECT c.* EXCLUDE (change_id, _ingest_date)
FROM position_replica r
JOIN latest c ON c.id = r.id AND r._metadata_timestamp <= c._metadata_timestamp
WHERE c._metadata_deleted IS NOT TRUE
UNION ALL
SELECT c.* EXCLUDE (change_id, _ingest_date) FROM latest c
WHERE NOT c._metadata_deleted AND NOT EXISTS (SELECT 1 FROM position_replica r WHERE r.id = c.id)
