"""Sinks: named Parquet tables and spreadsheet workbooks for manual checks."""
