"""shopcast: customer analytics and sales forecasting on Spark DataFrames.

Every operator takes and returns Spark DataFrames, so a caller can chain them,
write them, or inspect their plans with ``explain``.  Modules:

- ``sources``: reading the order-line tables and landed CSV line files.
- ``functions``: column expressions (date parsing, segments, special functions).
- ``operators``: cleaning, profiling, customer metrics, cohorts, daily series,
  purchase and spend models, forecasting, curation.
- ``streaming``: Structured Streaming jobs over arriving files and lines.
- ``plans``: named end-to-end jobs that read a folder of tables.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's functions by value in Python UDF tasks.

    Grouped fits and batch functions run in executor Python workers; shipping
    the code with the task means executors need no installed copy of the package.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
