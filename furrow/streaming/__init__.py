"""Structured Streaming jobs: topic in, checkpointed state, idempotent sinks out."""
