"""Scheduler entry points that read from and write to storage."""
