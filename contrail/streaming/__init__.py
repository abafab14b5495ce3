"""Continuous jobs over the message stream, built on the batch operators.

Each job has its own checkpoint and is exactly-once end to end: the source
offsets are checkpointed, and every sink write is keyed by the micro-batch id
so a replayed batch rewrites what it wrote before.
"""
