"""Sources and sinks: Parquet tables, delimited text files, round snapshots."""
