"""Data-quality checks on the source tables and the loaded fact table."""
