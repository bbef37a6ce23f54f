"""Readers and writers for input tables, landing-zone JSON, CSV archives and stored results."""
