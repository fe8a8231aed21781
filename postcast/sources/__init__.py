"""Readers and writers: Parquet tables, delivered TSV lines, TSV files."""
