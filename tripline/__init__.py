"""Trip-reliability analytics on Spark.

Lands monthly taxi-trip files into partitioned raw and clean tables without
duplicating rows on a rerun, cleans them through quality gates, and reports
which routes and zones are slow or unreliable, and when.

Everything is a ``DataFrame -> DataFrame`` function built from Spark's own
operators, so Catalyst plans it and the work spreads over the cluster.
"""

__version__ = "0.1.0"
