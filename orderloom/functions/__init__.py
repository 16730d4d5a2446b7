"""Column expressions for parsing JSON, text and timestamps, and for mapping statuses."""
