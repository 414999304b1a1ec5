-- uses conform_to_schema
UNION ALL
-- uses table_overwrite
