"""Column expressions for labels, numbers, dates and trays. All of them run inside the JVM."""
