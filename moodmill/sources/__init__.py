"""Data sources and sinks: tables, split files, topics, prediction files and scratch storage."""
