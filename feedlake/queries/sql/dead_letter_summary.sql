WITH causes AS (
    SELECT make_timestamp(epoch_us(event_time))::DATE AS failure_date, origin,
        if(error_message IS NULL, '(none)', string_split(error_message, ':')[1]) AS cause,
        count(*) AS failures, min(event_time) AS first_at, max(event_time) AS last_at
    FROM failed_envelopes GROUP BY ALL
)
SELECT *, failures / sum(failures) OVER (PARTITION BY failure_date, origin) AS day_share,
    (rank() OVER (PARTITION BY failure_date, origin ORDER BY failures DESC))::INTEGER AS cause_rank
FROM causes
