"""staylens: hotel-stay analytics over one dataset seen as documents, tables, a graph and vectors.

Every operator is DataFrame in, DataFrame out, and runs as ordinary Spark work (scans, projections,
aggregates, joins, windows and Structured Streaming).  Sub-packages:

* ``sources``   -- readers and writers: parquet tables, JSON document files, CSV, graph and vector stores.
* ``functions`` -- column expressions: scalar conversions, text analysis, vector maths.
* ``operators`` -- generic operators: version reduction, buckets and top terms, ranking, joins, graph
  patterns, postings, nearest neighbours, sketches, validation, embedding.
* ``plans``     -- the hotel application: pipelines and queries composed from the operators, each with a
  ``run_<name>(spark, root)`` job that reads the stored tables under ``root``.
* ``streaming`` -- the same collections and reports kept up to date from streams of files and rows.
"""

__version__ = "0.1.0"
