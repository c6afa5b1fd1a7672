"""Structured Streaming jobs over landing order lines, with restart-safe sinks."""
