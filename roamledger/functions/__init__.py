"""Column expressions for text, times and money. All are built-ins that run in the JVM."""
