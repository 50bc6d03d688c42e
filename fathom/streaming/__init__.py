"""Structured Streaming jobs: file ingest with checkpoints, running counts, stateful top-n, drifting JSON."""
