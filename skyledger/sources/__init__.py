"""Table sources and sinks: exports, environments, the catalog and JDBC."""
