"""Reusable DataFrame operators: cleaning, audits, splits, features, models and metrics."""
