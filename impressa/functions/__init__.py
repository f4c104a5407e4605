"""Column expressions shared by the planners (all JVM-side, no Python UDFs)."""
