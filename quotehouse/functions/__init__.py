"""Column expressions shared across the jobs."""
