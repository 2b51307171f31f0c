"""Readers and writers for lake tables, the event topic, CSV extracts and databases."""
