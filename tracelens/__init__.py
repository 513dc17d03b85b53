"""tracelens: behavioural profiling of method-invocation traffic on Spark.

Invocation messages (JSON envelopes of captured method calls) are decoded,
flattened into typed node rows, folded into a versioned behaviour model per
calling context, and scored into feature records that measure how rare or
deviant each invocation is.  Two scorers exist: a snapshot scorer against the
last committed model, and an online scorer against running statistics.
"""

__all__ = ["session"]
