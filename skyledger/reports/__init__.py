"""Read-only views and reports on customers, flights and sales."""
