"""Data sources: delivered CSV files, their line archive, and Parquet tables."""
