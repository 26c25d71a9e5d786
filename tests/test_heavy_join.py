"""Joins with heavy keys: the rows of a plain join, spread evenly."""

import pytest
from pyspark.sql import functions as F

from kestrel.operators.heavy_join import JOINS, heavy_keys, join_heavy


@pytest.fixture(scope="module")
def sides(spark):
    """A third of all rows has key 0 and a sixth has none; clashing names on both sides."""
    left = spark.range(12_000).select("id", F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 6 > 1, F.col("id") % 500).alias("key"),
                                      F.lit("x").alias("part"))
    right = spark.range(400).select(F.col("id").cast("long").alias("key"), (F.col("id") * 2).alias("value"), F.lit(1).alias("parts"))
    return left.cache(), right.union(right.where("key < 2")).cache()


@pytest.mark.parametrize("how", JOINS)
def test_equals_a_plain_join(sides, how):
    left, right = sides
    got = join_heavy(left, right, ["key"], ["id"], how, tasks=8, least_rows=10)
    want = left.join(right, ["key"], how)
    assert got.columns == want.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_no_task_gets_twice_the_median(spark, sides):
    left, right = sides
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        def rows_per_task(joined):
            return sorted(r[0] for r in joined.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("value"))
                          .drop("SPARK_PARTITION_ID()").collect())

        light = right.dropDuplicates(["key"])
        spread = rows_per_task(join_heavy(left, light, ["key"], ["id"], "left", tasks=8, least_rows=10))
        plain = rows_per_task(left.join(light, ["key"], "left"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert sum(spread) == sum(plain) == 12_000
    assert spread[-1] < 2 * spread[len(spread) // 2]
    assert plain[-1] > 2 * plain[len(plain) // 2]


def test_few_rows_have_no_heavy_keys(spark, sides):
    left, right = sides
    assert heavy_keys(left, ["key"], 8, 10_000) == []
    assert join_heavy(left.limit(0), right, ["key"], ["id"]).isEmpty()
    with pytest.raises(ValueError):
        join_heavy(left, right, ["key"], ["id"], "full")
