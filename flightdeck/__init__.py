"""flightdeck: airline on-time performance analytics on Apache Spark.

The package turns four tables (flights, aircraft, airlines, airports) and a
raw feed of delivered flight files into punctuality, fleet and data-quality
reports.  Every report is a lazy Spark DataFrame built from native
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and chooses join strategies; Python only runs where Spark has no built-in
operator (a bounded-memory heavy-hitter summary).

Layout:

* ``functions``  column expressions: clock times, delays, labels, validity.
* ``sources``    fixed-schema table readers, delimited files, the flight feed.
* ``operators``  reusable table steps: joins, grouped statistics, top-k,
                 latest-version selection, sketches, iterative graph steps.
* ``plans``      the reports, as functions of DataFrames.
* ``streaming``  Structured Streaming versions of the live reports.
* ``jobs``       one function per report taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
