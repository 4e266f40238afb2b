"""I/O for tables, CSV event files, JSON records and shared scratch space."""
