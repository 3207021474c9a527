"""Restartable Structured Streaming jobs that connect a source to its sinks."""
