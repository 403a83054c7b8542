"""Parquet tables with atomic commits, and scratch space shared across the cluster."""
