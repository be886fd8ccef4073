"""Data sinks: named files in the stage, and Parquet tables with atomic writes."""
