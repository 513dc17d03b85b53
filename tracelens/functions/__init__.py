"""Column expressions and the per-message JSON helper."""
