"""Structured Streaming jobs that incrementally update tables as order lines and corrections arrive.

Every stream deduplicates by ID in Spark's state store and processes each micro-batch with the same operators as
the batch jobs. There is no watermark, so late lines are never dropped and duplicates are never counted. The
trade-off is one state entry per ID, which RocksDB keeps on disk.
"""
