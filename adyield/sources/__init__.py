"""Sources and sinks: Parquet tables, CSV uploads, fact snapshots, JSON exports."""
