"""Sources and sinks: declared schemas, Parquet/CSV/JDBC readers, result caches."""
