"""Restartable Structured Streaming jobs that handle out-of-order and arbitrarily late data."""
