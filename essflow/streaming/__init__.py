"""Structured Streaming jobs: the same operators as the batch jobs, run continuously."""
