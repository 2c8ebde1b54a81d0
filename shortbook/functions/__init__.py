"""Column expressions for names, numbers, dates and identifiers. All of them run inside the JVM."""
