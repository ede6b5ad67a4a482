"""Structured Streaming ingest of movie-file lines."""
