"""Data sources: stored tables, spool directories, topics and replayed archives."""
