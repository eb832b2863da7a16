"""Column expressions: money, text, dates, digests, arrays and JSON. All run inside the JVM."""
