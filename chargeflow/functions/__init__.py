"""Column expressions: epoch-millisecond time arithmetic and JSON readers."""
