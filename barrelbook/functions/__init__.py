"""Column expressions for quarters, labels, quantities, dates and HTML. All run in the JVM."""
