"""Column expressions built from Spark's native functions only (no Python UDFs)."""
