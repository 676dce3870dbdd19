"""Data sources and sinks: the warehouse, the inbox, files and databases."""
