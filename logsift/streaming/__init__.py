"""Structured Streaming versions of the log and corpus jobs."""
