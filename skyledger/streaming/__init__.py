"""Structured Streaming jobs over appended raw rows and arriving responses."""
