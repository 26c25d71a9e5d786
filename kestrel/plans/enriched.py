"""Orders with the reading in force when they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.scan import choose_buckets, keyed_scan, running_max
from kestrel.plans.orders import ORDERS_SQL, orders
from kestrel.plans.ticks import READINGS_SQL, readings

#: A time before any reading, in microseconds, for orders without an arrival time.
BEFORE_ALL = -62_135_596_800_000_001

ORDERS_WITH_LATEST_READING_SQL = f"""
WITH o AS ({ORDERS_SQL}),
r AS (SELECT event_ts, max({{'id': line_id, 'n': n}}) AS last FROM ({READINGS_SQL}) GROUP BY event_ts)
SELECT o.line_id, o.arrival_ts, province, city, money, r.event_ts AS reading_ts, r.last.n AS reading_n
FROM o ASOF LEFT JOIN r ON o.arrival_ts >= r.event_ts
"""


def orders_with_latest_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid order with the latest reading at or before its arrival, null if there is none.

    Both feeds are put in one order of time and scanned in buckets, each order
    taking the largest reading before it: no row is paired with more than one other.
    """
    fields = ("line_id", "arrival_ts", "province", "city", "money")
    asked = orders(spark, folder).select(
        F.coalesce(F.unix_micros("arrival_ts"), F.lit(BEFORE_ALL)).alias("at"), F.struct(*fields).alias("placed"))
    known = readings(spark, folder).select(
        F.unix_micros("event_ts").alias("at"), F.struct("event_ts", "line_id", "n").alias("reading"))
    both = (known.unionByName(asked, allowMissingColumns=True)
            .withColumn("is_order", F.col("placed").isNotNull()).withColumn("own_id", F.coalesce("placed.line_id", "reading.line_id")))
    scanned = keyed_scan(both, [], ["at", "is_order", "own_id"], [running_max("reading", "latest")],
                         choose_buckets(both, "at"), dedup=False)
    return scanned.where("is_order").select(
        "placed.*", F.col("latest.event_ts").alias("reading_ts"), F.col("latest.n").alias("reading_n"))
