"""Column expressions: row-level transformations and aggregates that run in the JVM."""
