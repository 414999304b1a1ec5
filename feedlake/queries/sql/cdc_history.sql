WITH kept AS (
    SELECT * FROM position_staging WHERE id IS NOT NULL AND _metadata_timestamp IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id, _metadata_timestamp ORDER BY _metadata_deleted NULLS FIRST, change_id DESC)
)
SELECT id, _metadata_timestamp AS valid_from, lead(_metadata_timestamp) OVER by_time AS valid_to,
    coalesce(lead(_metadata_deleted) OVER by_time, false) AS ended_by_delete,
    change_id, shares, avg_price, status
FROM kept
WINDOW by_time AS (PARTITION BY id ORDER BY _metadata_timestamp)
QUALIFY _metadata_deleted IS NOT TRUE
