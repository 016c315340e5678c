"""Readers and writers for Parquet inputs, XLSX workbooks, SQL databases and tables persisted by jobs."""
