"""Incremental versions of the audits on Structured Streaming."""
