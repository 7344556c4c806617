"""Sinks: text reports, quarantine folders and keyed tables."""
