"""Demand models and time-based backtests that keep test dates out of the training data."""
