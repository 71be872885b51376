"""Column expressions that implement the booking schema's semantics."""
