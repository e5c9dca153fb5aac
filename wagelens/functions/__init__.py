"""Column expressions that work on any DataFrame."""
