"""Structured Streaming forms of the jobs.

Each job is a ``foreachBatch`` handler over a message stream.  Every write of
a batch goes to a new attempt folder under the batch id, and readers keep one
successful attempt per batch id, so a batch replayed after a failure counts
once: with the checkpoint committed after the handler returns, file outputs
are exactly-once and broker outputs at-least-once.  Nothing is overwritten.
"""
