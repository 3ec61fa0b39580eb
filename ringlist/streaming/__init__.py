"""Structured Streaming jobs that keep suppression inputs current between daily runs."""
