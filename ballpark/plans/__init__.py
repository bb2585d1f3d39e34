"""Queries and jobs over the feeds and the loaded tables."""
