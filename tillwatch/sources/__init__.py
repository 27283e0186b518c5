"""Data sources and sinks: history files, topics, archives and the store."""
