"""Checkpointed Structured Streaming jobs: the importer and the generators."""
