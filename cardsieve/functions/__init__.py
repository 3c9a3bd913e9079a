"""Column expressions for row-level logic, evaluated in the JVM where possible."""
