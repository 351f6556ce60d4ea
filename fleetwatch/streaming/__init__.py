"""Structured Streaming jobs, each checkpointed so a restart neither loses nor repeats records."""
