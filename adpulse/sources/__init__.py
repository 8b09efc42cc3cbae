"""Readers and writers: Parquet tables, delivered text lines and text hand-over files."""
