"""Column expressions: tokens, line cleanup, strict numbers."""
