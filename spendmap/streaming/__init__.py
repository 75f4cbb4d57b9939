"""Structured Streaming jobs over the live feed. All restart without data loss or duplicates."""
