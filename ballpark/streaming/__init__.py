"""Incremental and Structured Streaming loads by whole-game replacement."""
