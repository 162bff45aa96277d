"""Structured Streaming jobs.

Records can arrive weeks late and must never be dropped, so a watermark could never evict state.
To avoid an unbounded state store, each job keeps its state in its own output tables, and each
micro-batch reads only the partitions it affects.
"""
