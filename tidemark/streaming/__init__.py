"""Keeping targets current from feeds read as Structured Streaming sources.

Each micro-batch is applied to the stored target with the same merge
operators as the batch jobs.  Targets are stored in key buckets and a batch
rewrites only the buckets its keys fall into; the merges are idempotent per
key, so a batch replayed after a lost executor or a restart writes the same
rows again: nothing is lost or applied twice.
"""

__all__ = [
]
