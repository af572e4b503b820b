"""Readers and writers for files, Parquet tables and operational systems."""
