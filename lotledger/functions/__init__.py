"""Column expressions for text, numbers, dates and property keys. All run in the JVM."""
