"""Structured Streaming jobs that read from landing directories.

Results are independent of row order, micro-batch boundaries and restarts. Small running aggregates
are kept in Spark's state store. Unbounded state, such as every reading processed so far, is kept
in the store's tables instead, where it is compressed, pruned by date on read and committed
atomically with the output. This makes replaying a batch idempotent.
"""
