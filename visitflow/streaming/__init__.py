"""Structured Streaming versions of the incremental jobs (visit export and upload folder)."""
