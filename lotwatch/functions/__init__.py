"""Column expressions. All are built-in Spark expressions, so rows never leave the JVM."""
