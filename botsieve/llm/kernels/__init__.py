"""Task-local data structures that operators use to process one bounded batch at a time."""
