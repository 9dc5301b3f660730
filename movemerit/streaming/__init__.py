"""Structured Streaming jobs that keep stored tables up to date between nightly runs.

Activities can be re-sent weeks later or arrive months late, and must be counted exactly once.
The jobs therefore set no watermark: previously seen IDs stay in the RocksDB state store,
distributed across the shuffle partitions. Results do not depend on arrival order, micro-batch
boundaries or restarts.
"""
