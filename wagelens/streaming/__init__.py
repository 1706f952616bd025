"""Structured Streaming jobs that incrementally update tables as rows arrive.

Rows can arrive months late and must not be dropped, so no job uses a watermark. Results are persisted
in tables; Spark's state store holds only the keys of the payloads seen.
"""
