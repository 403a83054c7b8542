"""Load steps. Each one modifies a stored warehouse and is safe to rerun."""
