"""Readers and writers for the event log, the message topic and derived tables."""
