"""Structured Streaming jobs.

Sources are the landed feeds and tables as file streams; every query keeps
a checkpoint, and every sink is idempotent per micro-batch: appends go to a
``batch`` partition that a replay rewrites, merges recompute the touched
partitions from the stored state, and counters are re-summed from stored
per-batch deltas. A restart from the checkpoint therefore neither loses nor
repeats a message.
"""
