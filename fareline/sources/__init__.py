"""Readers and writers: parquet tables, workbook extracts, price lists, CSV export."""
