"""tableworks: order reporting and bulk table maintenance on Spark.

Reports, set-based inserts, updates and deletes, archiving, identity keys,
integrity checks, schema changes and all-or-nothing change batches, written
as plain DataFrame functions so that Catalyst plans and Spark runs all of
the work.
"""

__version__ = "0.1.0"
