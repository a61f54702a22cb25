"""Data sources and sinks: datasets, tables, databases, topics and text files."""
