"""Fraud detection rules, weighted risk scoring and the lightweight arrival check for incoming payments."""
