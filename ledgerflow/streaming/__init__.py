"""Checkpointed Structured Streaming jobs: incremental filing ingest and publication counts."""
