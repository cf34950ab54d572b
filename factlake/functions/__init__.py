"""Column expressions for keys, text processing and JSON validation. All run in the JVM."""
