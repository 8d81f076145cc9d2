"""starloom: snapshot-to-star-schema warehouse loading on Spark.

The package turns full employee snapshots (delimited text or archived
staging rows) into a star schema with stable surrogate keys, checks every
integrity rule before publishing, and answers workforce questions over the
published tables.

Layout:

* ``functions`` -- column expressions (text normalisation, lenient type
  conversion, computed measures).
* ``operators`` -- schema-independent DataFrame operators: member
  extraction, surrogate keys, merges, integrity checks.
* ``sources`` -- readers for feeds, staged snapshots and the published
  warehouse, and the load-folder store that publishes atomically.
* ``plans`` -- the employee warehouse model and the jobs built on it.
* ``streaming`` -- Structured Streaming jobs over arriving feed files.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
