"""Column expressions built as Spark SQL strings."""
