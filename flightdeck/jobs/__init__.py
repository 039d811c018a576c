"""Runnable jobs: one function per report, taking ``(spark, tables_dir)``.

``tables_dir`` holds the tables as ``<name>.parquet``.  Jobs that write
files or keep state do so in a new folder under ``spark.checkpoint.dir``
unless an output folder is given.  Beside each job sits the SQL that states
its result over the same tables, used by the test suite as an independent
check.
"""
