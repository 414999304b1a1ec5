"""Sources and sinks: text files, Parquet tables, schema files and the shared work directory."""
