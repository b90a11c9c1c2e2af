"""Incremental jobs on Structured Streaming: dump ingest and running summaries."""
