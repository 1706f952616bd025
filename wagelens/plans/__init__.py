"""Batch job entry points. Each job takes storage paths, publishes its output and returns it re-read from storage."""
