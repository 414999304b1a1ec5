SELECT * FROM position_staging WHERE _ingest_date IS NULL OR _ingest_date >= DATE '2013-03-31'
