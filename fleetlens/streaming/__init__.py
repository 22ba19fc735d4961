"""Checkpointed Structured Streaming jobs over the event and metrics topics."""
