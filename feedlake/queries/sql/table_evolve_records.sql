SELECT *, NULL::VARCHAR AS _ingest_date, NULL::BIGINT AS change_id FROM position_replica
UNION ALL BY NAME
SELECT * REPLACE (_ingest_date::VARCHAR AS _ingest_date) FROM position_staging
