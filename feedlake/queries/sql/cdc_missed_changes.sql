WITH latest AS (
    SELECT * FROM position_staging WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY id
        ORDER BY _metadata_timestamp DESC NULLS LAST, _metadata_deleted NULLS FIRST, change_id DESC)
),
stored AS (SELECT id, max(_metadata_timestamp) AS replica_at FROM position_replica GROUP BY id)
SELECT c.id, change_id, _metadata_timestamp AS changed_at, replica_at, CASE
    WHEN r.id IS NULL AND NOT _metadata_deleted THEN 'missing_row'
    WHEN replica_at < _metadata_timestamp AND _metadata_deleted THEN 'missed_delete'
    WHEN replica_at < _metadata_timestamp THEN 'missed_update'
END AS problem
FROM latest c LEFT JOIN stored r ON r.id = c.id
WHERE _metadata_timestamp IS NOT NULL AND _ingest_date < DATE '2013-03-31' AND problem IS NOT NULL
