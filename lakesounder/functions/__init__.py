"""Column expressions for paths, units and JSON text, using only built-in Spark functions (no UDFs)."""
