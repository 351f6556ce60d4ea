"""Readers of topics, files and tables, and batch sinks."""
