"""Readers and writers: Parquet tables, files, JDBC and broker topics."""
