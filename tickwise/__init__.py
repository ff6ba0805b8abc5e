"""tickwise: market time series and headline sentiment on Spark.

The library turns a raw headline feed and daily price bars into daily
sentiment, technical indicators, model-ready features, a recurrent
next-close forecast and its evaluation. Every operator takes and returns
Spark DataFrames (or Columns), so the work is planned by Catalyst and runs
on the cluster; nothing loops over symbols on the driver.

Modules:

* ``tickwise.sources``    -- table, CSV and delimited-file readers and writers
* ``tickwise.functions``  -- Column expressions (timestamps, labels, scoring)
* ``tickwise.operators``  -- DataFrame-in, DataFrame-out operators
* ``tickwise.forecast``   -- the recurrent network kernel and its Spark training
* ``tickwise.plans``      -- end-to-end jobs over a folder of tables
* ``tickwise.streaming``  -- incremental versions of the daily jobs
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Grouped pandas steps (the exponential averages, network training and
    scoring) run functions from this package on executors; pickling them by
    value means executors need no installed copy of the package.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
