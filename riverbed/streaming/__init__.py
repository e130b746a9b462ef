"""Structured Streaming forms of the jobs, with checkpoints and idempotent sinks."""
