"""Structured Streaming versions of the feeds, and live monitors."""
