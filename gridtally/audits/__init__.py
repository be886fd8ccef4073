"""Read-only checks of extract runs, the stage, the raw table and the fact table."""
