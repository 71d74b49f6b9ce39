"""Sources and sinks: Parquet tables, CSV downloads, feed responses, topics and databases."""
