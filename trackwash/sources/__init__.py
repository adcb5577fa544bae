"""Sources and sinks: the message log (parquet table, file stream or Kafka),
the geolocation range file, the rule catalog and the counter table."""
