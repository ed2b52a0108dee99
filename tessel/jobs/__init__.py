"""Command-line batch jobs over delimited text files.

Each job is a function of a session and paths, plus a ``main`` usable with
``spark-submit``::

    spark-submit -m tessel.jobs.kmeans_step POINTS CENTROIDS OUT

(or ``python -m tessel.jobs.<job> ...`` with a local Spark). A failing job
raises, so ``spark-submit`` exits with a non-zero status.
"""
