"""Bounded number sequences, both ends inclusive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def number_sequence(spark: SparkSession, first: int, last: int,
                    partitions: int | None = None) -> DataFrame:
    """Numbers ``first`` .. ``last`` inclusive as column ``n`` (long)."""
    df = spark.range(first, last + 1, 1, numPartitions=partitions)
    return df.withColumnRenamed("id", "n")
