"""Batch jobs that write tables or publish messages."""
