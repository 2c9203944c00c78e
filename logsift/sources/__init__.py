"""Readers for stored tables and plain-text directories."""
