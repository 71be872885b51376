"""Database schema definitions: tables, constraints, views and table functions."""
