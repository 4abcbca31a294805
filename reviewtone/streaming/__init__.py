"""Structured Streaming jobs that resume after a shutdown or failure without data loss or duplicates."""
