"""Prioritised message delivery and delivery-log analytics on Spark.

The package is organised by role:

* ``sources``   – reading and writing tables, logs, message records and reports.
* ``functions`` – column expressions shared by several jobs (log patterns,
  report rounding, JSON field checks, priority rules).
* ``operators`` – ``DataFrame -> DataFrame`` building blocks.
* ``streaming`` – Structured Streaming lanes, delivery and incremental reports.
* ``plans``     – end-to-end jobs that read a folder of tables and return a
  DataFrame; these are what a scheduler or notebook calls.
"""

__version__ = "0.1.0"
