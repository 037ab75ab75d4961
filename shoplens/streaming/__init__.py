"""Incremental jobs over order lines that arrive as a stream."""
