"""Structured Streaming jobs.

Micro-batches are handled in ``foreachBatch`` with writes keyed by batch id,
so the at-least-once delivery of a restarted query becomes exactly-once in
the tables: a replayed batch replaces what its first attempt wrote.  State
that must be maintained (dashboard summaries, latest observation per
aircraft) is kept as versions, each derived from the version of the batch
before it, never updated in place.
"""
