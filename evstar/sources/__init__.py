"""Readers and writers: Parquet tables, CSV extracts, raw extract lines, JDBC."""
