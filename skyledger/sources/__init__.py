"""Data sources and sinks: files, partitioned tables, URLs and databases."""
