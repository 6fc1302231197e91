"""Sources and sinks: Parquet tables, positional line files, tab-separated records, CSV."""
