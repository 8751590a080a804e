"""Structured Streaming and restartable batch jobs with exactly-once output."""
