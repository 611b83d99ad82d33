"""Sources and sinks: Parquet tables, CSV deliveries, raw delivered lines and report targets."""
