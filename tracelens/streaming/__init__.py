"""Structured Streaming jobs over invocation messages.

Micro-batches are handled in ``foreachBatch`` with exactly-once effects: each
batch's output goes to a fresh attempt folder and becomes visible only when a
commit row naming it is appended to the table's commit log, so a batch
replayed after a restart never duplicates rows and nothing is deleted.
"""

__all__ = []
