"""Incremental processing of landing sales files with Structured Streaming."""
