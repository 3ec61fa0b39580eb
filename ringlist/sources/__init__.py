"""Readers of the input tables, the history table and the list sinks."""
