"""Data sources: the paginated API, staged files and folders of Parquet tables."""
