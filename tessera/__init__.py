"""tessera: text-corpus, embedding, keyed-join and ordered-sequence jobs on Spark.

The package is layered:

* ``tessera.functions`` - ``Column -> Column`` helpers (text normalisation,
  tokenising patterns, stable hashes).
* ``tessera.sources`` - readers and writers (table folders, whole-text folders,
  word lists, text sinks).
* ``tessera.operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``tessera.plans`` - whole jobs that read a folder of tables and return a
  DataFrame, one per named query.
* ``tessera.streaming`` - Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
