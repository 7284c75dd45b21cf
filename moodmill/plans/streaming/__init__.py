"""Streaming jobs that process all available input and return their output table."""
