WITH quarantined AS MATERIALIZED (
-- uses feed_quarantine
)
SELECT * FROM (
    WITH feed_lines AS (
        SELECT line_id, trim(regexp_replace(line, ' *, *', ',', 'g'), ' ') AS line FROM quarantined
    )
    SELECT * FROM (
-- uses feed_load
    )
)
