"""Structured Streaming jobs. Each resumes from its checkpoint and writes retried batches idempotently."""
