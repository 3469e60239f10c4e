"""Column expressions built from native Spark SQL functions, with no Python UDFs."""
