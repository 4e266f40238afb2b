"""Column expressions and shared Arrow conversion helpers for vector operations."""
