"""Streaming jobs that keep store tables up to date, with exactly-once processing across restarts."""
