"""Readers and writers for stored payloads, export files and job output tables."""
