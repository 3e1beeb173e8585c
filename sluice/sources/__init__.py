"""Readers: Parquet tables with declared schemas, raw text lines, delimited
files, and the line-to-table parsers shared by the jobs."""
