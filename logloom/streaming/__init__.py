"""Structured Streaming jobs over a partitioned log and their replay-safe sinks."""
