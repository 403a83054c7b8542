"""Generic DataFrame operators with no banking-specific logic."""
