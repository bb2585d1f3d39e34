"""Readers of the raw feeds and sinks for the loaded tables."""
