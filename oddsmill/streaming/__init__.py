"""Structured Streaming jobs.

Messages may arrive days late and must still be processed, so these jobs cannot set a watermark and
Spark could never evict per-message state. Unbounded state is therefore kept in Parquet tables,
written once per batch. Only the running totals per category use the state store.
"""
