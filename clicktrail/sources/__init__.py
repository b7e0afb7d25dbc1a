"""Readers: landed Parquet tables and raw delivered hit files."""
