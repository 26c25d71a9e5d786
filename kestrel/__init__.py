"""kestrel: keyed stream analytics on Spark SQL and Structured Streaming.

Running aggregates, count and time windows, watermarks, sessions, routing,
recoverable keyed state, resumable ingest and upsert sinks, written as
DataFrame transformations that Catalyst plans and a cluster scales out.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions and classes by value, so executors
    run user callbacks and helpers without the package installed there."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
