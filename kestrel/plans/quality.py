"""Feed quality: how many deliveries of each feed were set aside, and why."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.plans.numbers import parse_numbers
from kestrel.plans.orders import parse_orders
from kestrel.plans.ticks import parse_readings, parse_ticks
from kestrel.sources.tables import read_table

PARSERS = {
    "number_lines": parse_numbers,
    "order_lines": parse_orders,
    "tick_lines": parse_ticks,
    "stamped_lines": parse_readings,
}


def feed_rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and reason, the number of distinct deliveries set aside,
    with the feed's distinct deliveries and the rejected share."""
    parts = []
    for feed, parse in PARSERS.items():
        verdicts = parse(read_table(spark, folder, feed)).verdicts
        counts = verdicts.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
        # One row per reason: the total over this tiny result needs no shuffle of data.
        counts = counts.withColumn("deliveries", F.sum("lines").over(Window.partitionBy()))
        parts.append(counts.filter(F.col("reason").isNotNull())
                     .select(F.lit(feed).alias("feed"), "reason", "lines", "deliveries"))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.withColumn("share", F.col("lines") / F.col("deliveries"))
