"""Column expressions for money, dates and text. All of them run inside the JVM."""
