"""Structured Streaming jobs that incrementally update stored tables from edits, records and requests.

No stream sets a watermark, because late data must never be dropped. Results are independent of
arrival order, duplicate deliveries, micro-batch boundaries and restarts.
"""
