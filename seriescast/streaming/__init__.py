"""Structured Streaming jobs.

Each job returns a ``DataStreamWriter``; the caller sets the trigger and checkpoint location. Late
data is always accepted, so there are no watermarks. Every micro-batch update is idempotent, so
retrying a failed batch neither loses nor duplicates rows.
"""
