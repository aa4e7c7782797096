"""Batch jobs that run against a store. Each commits its writes atomically and is safe to rerun."""
