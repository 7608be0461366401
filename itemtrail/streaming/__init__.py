"""Structured Streaming jobs: edge counts kept current and lookups answered as they arrive."""
