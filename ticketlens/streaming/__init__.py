"""Structured Streaming jobs that load export files as they arrive."""
