"""Structured Streaming jobs: feed ingestion and running counts.

Every query keeps its progress in a checkpoint under the session's checkpoint
folder, so a restart resumes after the last committed micro-batch: no row is lost
or counted twice. Aggregations keep their running totals in Spark's state store
and publish them in update mode; the sinks store each batch's updates in a folder
per batch id, rewritten whole if a batch is replayed, and the current table is the
latest update of each key.
"""
