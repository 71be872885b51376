"""Inserts and procedure calls, applied in bulk with the same result as serial execution."""
