"""Structured Streaming jobs that resume from their checkpoints without data loss or duplicates.

Events can arrive days late and must not be dropped, so no watermark could safely evict per-event
state. To avoid an unbounded state store, the jobs track processed events in day-partitioned
tables, and each micro-batch reads only the minute ranges that it covers.
"""
