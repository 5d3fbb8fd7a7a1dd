"""Structured Streaming jobs: file and record sources, stateful counts, sinks."""
