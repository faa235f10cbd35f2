"""Structured Streaming and incremental variants of the warehouse jobs."""
