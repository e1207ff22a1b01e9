"""Structured Streaming jobs: feed ingest and running aggregates with restartable checkpoints."""
