SELECT encode(original_text) AS payload,
    strftime(make_timestamp(epoch_us(event_time)), '%Y-%m-%d %H:%M:%S.%g') || '000'
        AS timestamp_attribute,
    error_message AS error_attribute, if(error_message IS NULL, 1, 2) AS attribute_count
FROM failed_envelopes WHERE origin = 'text' AND original_text IS NOT NULL
