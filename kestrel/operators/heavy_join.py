"""Joins in which a few keys may hold a large share of all rows.

A plain join sends all rows of a key to one task. Here, keys with many rows are
found by counting. Their rows are spread over several parts, and the other side
is repeated once per part, for these keys only. All other keys are joined as usual.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.names import free_name

#: Parts into which the work of one task is cut, so that parts that happen to meet in a task weigh little.
PARTS_PER_TASK = 16
JOINS = ("inner", "left", "left_semi", "left_anti")


def heavy_keys(df: DataFrame, keys: list[str], tasks: int, least_rows: int) -> list[tuple]:
    """Keys with more rows than a part should have, each followed by its number of parts.

    A part has ``least_rows`` rows or, in larger tables, its share of all rows.
    There are fewer such keys than parts, so the list stays small at any size.
    """
    part = max(least_rows, math.ceil(df.count() / (tasks * PARTS_PER_TASK)))
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > part)
    return [(*row[:-1], math.ceil(row[-1] / part)) for row in counts.collect()]


def join_heavy(left: DataFrame, right: DataFrame, on: list[str], spread_by: list[str], how: str = "inner",
               tasks: int | None = None, least_rows: int = 10_000) -> DataFrame:
    """``left.join(right, on, how)``, with the rows of heavy keys of ``left`` spread over many tasks.

    ``spread_by`` names columns of ``left`` that tell the rows of a key apart; rows
    equal in all of them stay together. Right and full joins are not possible, as
    rows of ``right`` are repeated. ``right`` should have few rows per heavy key.
    ``left`` is read three times: checkpoint it first if it is dear to compute.
    """
    if how not in JOINS:
        raise ValueError(f"how must be one of {', '.join(JOINS)}")
    spark = left.sparkSession
    heavy = heavy_keys(left, on, tasks or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))),
                       least_rows)
    if not heavy:
        return left.join(right, on, how)
    part, parts = free_name("part", left, right), free_name("parts", left, right)
    names = [free_name(f"heavy_{i}", left, right) for i in range(len(on))]
    types = [left.schema[key].dataType.simpleString() for key in on]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in zip([*names, parts], [*types, "int"], strict=True))
    known = F.broadcast(spark.createDataFrame(heavy, schema))

    def with_parts(df: DataFrame) -> DataFrame:
        same = reduce(lambda a, b: a & b, [df[key].eqNullSafe(known[name]) for key, name in zip(on, names, strict=True)])
        return df.join(known, same, "left").withColumn(parts, F.coalesce(parts, F.lit(1))).drop(*names)

    spread = with_parts(left).withColumn(part, F.pmod(F.xxhash64(*spread_by), F.col(parts)).cast("int")).drop(parts)
    repeated = with_parts(right).withColumn(part, F.explode(F.sequence(F.lit(0), F.col(parts) - 1))).drop(parts)
    return spread.join(repeated, [*on, part], how).drop(part)
