"""I/O for input tables, CSV feeds, stored tables and scratch space."""
