WITH
-- uses feed_records
SELECT line_id, sequence_number, expected_sequence_number, time_ms, event_code, event_code_descr,
    system_code, system_code_descr, stock_symbol
FROM records WHERE kind = 'V'
