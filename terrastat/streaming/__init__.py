"""Incremental jobs on Structured Streaming.

Both jobs keep their progress in a checkpoint folder and write with
idempotent, key-based merges, so a restart after a stop (or a replayed
micro-batch) neither loses nor repeats rows.
"""
