"""Structured Streaming jobs.

Each job keeps its checkpoints and output tables in one directory. ``start`` takes the input stream
and a trigger. Restarting with the same directory resumes the job, and batch replays are idempotent.
"""
