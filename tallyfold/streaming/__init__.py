"""Structured Streaming jobs: running word counts and change-log maintenance."""
