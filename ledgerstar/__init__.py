"""A retail bank's dimensional warehouse, built and kept current with Spark."""

__version__ = "0.1.0"
