"""Data sources and sinks: input tables, topics, connectors and stored tables."""
