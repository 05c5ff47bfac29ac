"""Readers and writers: Parquet, delivered text files, the catalog, JDBC and CSV reports."""
