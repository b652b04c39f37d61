"""Structured Streaming jobs over landing trip files and storage listings."""
