"""Structured Streaming jobs that update tables incrementally as source rows arrive.

Hospital feeds deliver rows twice, out of order and up to months late, and no row may be lost. These jobs
set no watermark because it would drop late data; their state is retained on disk indefinitely.

Each ``start_*`` function takes a streaming DataFrame and returns the running query. Checkpoints are stored
in the warehouse, so a restarted query resumes where it left off.
"""
