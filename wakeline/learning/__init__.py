"""Scaling, fitting, scoring and explaining the next-position and next-on-ground models."""
