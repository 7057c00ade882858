"""vectorlab: clustering and aggregation of large tables of numeric vectors on Spark.

Subpackages:

* ``functions`` - column expressions (text parsing, distances, formatting).
* ``sources`` - readers and writers for point lines, seed lines and center files.
* ``operators`` - DataFrame operators: k-means, vector sums, keyed-record summaries.
* ``plans`` - table-level jobs and reports built from the operators.
* ``streaming`` - Structured Streaming versions of ingest, assignment and sums.
"""

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Send this package's Python functions to executors with the task.

    Executors then run the Arrow kernels and vectorized functions even where
    the package is not installed next to them.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
