"""Complete jobs: each takes a SparkSession and the folder holding the input tables.

A job reads its tables, runs the operators, writes what the job is for (tables, layouts, text
exports) under a fresh run folder (see :mod:`plinth.session`) and returns the result as a
DataFrame.  Results that are written are returned by re-reading the written table, so the
caller's action does not recompute the job.
"""
