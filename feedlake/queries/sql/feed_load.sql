WITH
-- uses feed_records
SELECT * FROM feed_table
