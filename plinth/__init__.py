"""plinth: partitioned tables, relational jobs, record search and 2-D spatial analytics on Spark.

Every public function takes and returns Spark DataFrames (or a SparkSession plus paths for
whole jobs), so the work runs on the cluster and composes with ``DataFrame.transform``.

Subpackages:

* ``plinth.sources``   -- readers for tables, raw text lines and JSON documents.
* ``plinth.functions`` -- column expressions: strict number parsing, geometry, text formats.
* ``plinth.operators`` -- layouts, sorts, joins, search and spatial operators.
* ``plinth.sinks``     -- table and text writers.
* ``plinth.plans``     -- complete jobs over a folder of input tables.
* ``plinth.streaming`` -- the same jobs over input that arrives as a stream.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python tasks (``mapInPandas``) run on
    executors that do not have the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
