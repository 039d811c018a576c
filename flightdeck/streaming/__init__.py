"""Structured Streaming versions of the live reports.

Flight records are read as a file stream.  Each report keeps its state in
Spark's checkpointed state store and publishes results through
``sinks.CommittedBatchTable`` (``foreachBatch``) or Spark's file sink, both
exactly-once across stops and restarts.
"""
