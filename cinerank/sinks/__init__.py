"""Stored outputs: the shared workspace and versioned, restart-safe tables."""
