"""Column expressions for log lines and plain text."""
