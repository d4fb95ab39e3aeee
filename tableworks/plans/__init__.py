"""Jobs: reports, checks, changes, loads and batch workflows over the order schema.

Each job has a DataFrame function (tables in, result out) and a runner
``run_<job>(spark, source_dir, ...)`` that reads the stored tables with their
declared schemas, runs it and writes what the job writes.

* ``reports`` -- sales reports, listings and bound-value lookups
* ``checks`` -- integrity checks that return violating rows, and identity keys
* ``maintenance`` -- single changes to one table, run as batches on a table store
* ``loads`` -- validated loads with a quarantine
* ``exports`` -- text exports of whole tables
* ``workflows`` -- archives and multi-batch maintenance runs
* ``incremental`` -- the restartable archive
* ``batches`` -- the all-or-nothing table store behind every change
* ``output`` -- where job results are written
"""
