"""Structured Streaming versions of the feed jobs.

Each ``start_*`` function takes a streaming DataFrame and the sink and
checkpoint folders and returns the running query; the ``stream_*`` jobs run
one over a stored table to completion (``availableNow``) and return what the
sink holds.  Checkpoints make every query restartable without loss or
repetition.
"""
