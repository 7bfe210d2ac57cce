"""Column expressions. Each function takes columns and returns a column that is evaluated in the JVM."""
