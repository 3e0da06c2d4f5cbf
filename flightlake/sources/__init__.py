"""Readers and writers: raw files, the curated lake, and the append-only logs."""
