"""Readers and writers: visit exports, upload folders and stored tables."""
