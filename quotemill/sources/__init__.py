"""Data sources and sinks: input tables, landing files, published tables and scratch storage."""
