"""Data sources: Parquet tables, the publication directory tree and its delimited files."""
