"""Batch jobs that combine operators with table reads, writes and logging."""
