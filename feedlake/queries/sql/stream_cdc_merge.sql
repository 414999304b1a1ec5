WITH retained AS (
-- uses cdc_retention
),
latest AS (
    SELECT * EXCLUDE (change_id, _ingest_date) FROM retained
    WHERE id IS NOT NULL AND _metadata_timestamp IS NOT NULL AND _metadata_deleted IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY _metadata_timestamp DESC, _metadata_deleted, change_id DESC)
),
seeded AS (
    SELECT * FROM position_replica WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) = 1
),
untouched AS (
    SELECT r.* FROM seeded r
    ANTI JOIN latest c ON c.id = r.id AND r._metadata_timestamp <= c._metadata_timestamp
)
SELECT * FROM untouched
UNION ALL
SELECT * FROM latest ANTI JOIN untouched USING (id) WHERE NOT _metadata_deleted
