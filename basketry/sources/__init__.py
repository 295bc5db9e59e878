"""Data sources and sinks: landing tables, export files, stored tables and scratch storage."""
