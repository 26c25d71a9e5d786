"""Running streaming queries to completion, with bounded restarts."""

from __future__ import annotations

import time
from contextlib import contextmanager
from typing import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery


def run_until_done(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input and stop."""
    query.awaitTermination()
    return query


def run_with_restarts(start: Callable[[], StreamingQuery], max_restarts: int = 3,
                      delay_seconds: float = 5.0) -> int:
    """Start a query and restart it from its checkpoint after a failure.

    ``start`` builds and starts the query (it is called again on every
    restart, so it can pick up what the failed run recorded). Returns the
    number of restarts used; raises after ``max_restarts`` failures.
    """
    restarts = 0
    while True:
        query = start()
        try:
            query.awaitTermination()
            return restarts
        except StreamingQueryException:
            if restarts >= max_restarts:
                raise
            restarts += 1
            time.sleep(delay_seconds)


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None):
    """Start streaming queries inside this block with ``partitions`` state partitions.

    A stateful query keeps the shuffle partition count it first ran with for
    its whole life (it is stored in the checkpoint), so it is set when the
    query is created: by default to the cluster's parallelism rather than a
    fixed session-wide number. The session's setting is restored afterwards.
    """
    n = partitions or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield n
    finally:
        spark.conf.set(key, before)
