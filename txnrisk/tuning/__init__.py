"""Backtests, what-if analyses and monitors for tuning rule thresholds and scores."""
