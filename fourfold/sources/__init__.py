"""Readers and writers: Parquet tables, CSV/TSV/text files, reports."""
