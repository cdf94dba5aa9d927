"""Column expressions for JSON, time, money and text. All of them run inside the JVM."""
