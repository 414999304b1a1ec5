WITH
-- uses feed_records
SELECT * FROM feed_table UNION ALL SELECT * FROM feed_table
