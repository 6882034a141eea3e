"""Sources and sinks: landing files, Parquet tables and the SQL warehouse."""
