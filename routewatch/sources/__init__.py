"""Sources and sinks: Parquet tables, ZIP archives of CSV members, CSV and partitioned outputs."""
