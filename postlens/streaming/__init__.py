"""Structured Streaming jobs and exactly-once table sinks."""
