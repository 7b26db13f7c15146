"""Structured Streaming jobs that update tables incrementally from bars, trades and order records.

These jobs accept arbitrarily late data, so a watermark cannot bound Spark's state store. They
keep their state in partitioned tables instead, and rewrite the partitions affected by each batch.
All updates are idempotent. Combined with checkpointing, this lets a job stop at any point and
resume without data loss or duplicates.
"""
