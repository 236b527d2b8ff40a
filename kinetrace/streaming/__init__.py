"""Structured Streaming jobs for live feeds and watched directories."""
