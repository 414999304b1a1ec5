WITH retained AS (
-- uses cdc_retention
),
latest AS (
-- uses cdc_latest
),
counted AS (
    SELECT change_id, id, _metadata_deleted AS deletes,
        (SELECT count(*) FROM retained s WHERE s.id IS NOT DISTINCT FROM c.id) AS retained_changes,
        (SELECT count(*) FROM position_replica r WHERE r.id = c.id) AS replica_rows,
        (SELECT count(*) FROM position_replica r
            WHERE r.id = c.id AND r._metadata_timestamp <= c._metadata_timestamp) AS affected_rows
    FROM latest c
)
SELECT * EXCLUDE (deletes), CASE
    WHEN affected_rows > 0 AND deletes THEN 'delete'
    WHEN affected_rows > 0 THEN 'update'
    WHEN replica_rows > 0 THEN 'stale'
    WHEN NOT deletes THEN 'insert'
    ELSE 'ignore'
END AS action
FROM counted
