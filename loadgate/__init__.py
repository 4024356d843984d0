"""Dependency-gated table loading on Apache Spark.

A *source* is a raw table that an ingest job loads and reports on in
``source_status``; a *target* is a derived table built from sources.  The
registry ``target_dependencies`` lists the sources each target needs,
``target_config`` says how each target is built, and ``target_status`` is the
append-only audit log of target loads.  ``load_requests`` groups requested
targets into job runs.

Subpackages:

* ``functions`` - column expressions shared by every job (list parsing, time
  arithmetic, ordering keys).
* ``sources`` - reading and writing the control tables.
* ``operators`` - DataFrame-to-DataFrame building blocks (the gate, graph
  closure, ordered-sequence and as-of operators, history statistics).
* ``plans`` - the named jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
