"""Data sources and sinks: input tables, message topics and the warehouse."""
