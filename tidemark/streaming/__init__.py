"""Structured Streaming forms of the jobs: sources, idempotent sinks, stateful steps."""
