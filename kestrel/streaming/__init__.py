"""Structured Streaming jobs.

Two patterns keep results restartable:

* Spark's own state store (streaming aggregations, ``applyInPandasWithState``)
  with update output written by ``foreachBatch`` into a result log, one
  folder per batch id; the current result is the latest row per key.
* Versioned tables for state that a whole batch job must see: each batch
  reads the newest version older than itself and writes its own folder,
  ``v=<batch id>``, never the folder it reads. A replayed batch rewrites the
  same folder from the same input, so it changes nothing.
"""
