"""Column expression helpers for calendar attributes and exact monetary arithmetic."""
