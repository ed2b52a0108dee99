"""tessel: k-means clustering, graph partitioning by breadth-first search and
sparse matrix products as Spark DataFrame jobs.

Subpackages:

* ``functions`` - column expressions and small per-batch kernels (parsing,
  number formatting, nearest-centroid search).
* ``sources`` - loading tables and text files, writing text output and
  round snapshots.
* ``operators`` - the DataFrame-in, DataFrame-out building blocks.
* ``plans`` - ready-made queries over a folder of Parquet tables.
* ``jobs`` - command-line jobs over delimited text files.
* ``streaming`` - Structured Streaming versions of the point pipelines.
"""

__version__ = "0.1.0"
