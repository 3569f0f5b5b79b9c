"""Structured Streaming jobs that keep tables up to date.

Job state lives in Spark's keyed RocksDB state store, so the cost of a micro-batch depends on its own size, not on
the size of the state. These jobs accept arbitrarily late data, so no watermark is used to evict state.
"""
