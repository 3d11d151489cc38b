"""Structured Streaming jobs.

Every job reads its source with a fixed schema, keeps a checkpoint, and writes
each micro-batch idempotently (a replayed batch id overwrites its own output),
so a stop and restart from the checkpoint neither loses nor repeats rows.
"""
