SELECT make_timestamp(epoch_us(publish_time))::DATE AS ingest_date, count(*) AS row_count,
    count(DISTINCT message_id) AS message_count,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    min(publish_time) AS first_published, max(publish_time) AS last_published
FROM change_messages GROUP BY ALL
