"""Integrity checks and data profiling for stored and incoming rows."""
