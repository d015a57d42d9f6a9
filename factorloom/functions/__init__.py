"""Column expressions and conversion helpers shared across jobs."""
