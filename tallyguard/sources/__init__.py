"""Readers for the typed tables and the raw JSON Lines deliveries, and report sinks."""
