-- uses cdc_retention
QUALIFY 1 = row_number() OVER (PARTITION BY id
    ORDER BY _metadata_timestamp DESC NULLS LAST, _metadata_deleted NULLS FIRST, change_id DESC)
