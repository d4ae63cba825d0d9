"""Data sources and sinks: input tables, topics, the archive and result tables."""
