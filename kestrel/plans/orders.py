"""Order feed jobs: parsing, running totals and extremes per province.

An order line is ``province,city,money``. Running jobs emit one row per
valid order in line_id order, computed on the bucketed scan so that the
largest province is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.parsing import has_fields, nth_field, parse_decimal
from kestrel.operators.recent import recent_values
from kestrel.operators.scan import (
    choose_buckets, keyed_scan, running_first, running_max, running_min, running_sum)
from kestrel.plans.parsed import Parsed, first_failure, split_valid
from kestrel.sources.tables import read_table

# Valid orders of the feed, one per line_id.
ORDERS_SQL = r"""
WITH d AS (SELECT DISTINCT line_id, arrival_ts, line FROM order_lines WHERE line IS NOT NULL),
f AS (SELECT line_id, arrival_ts, string_split(line, ',') AS p FROM d)
SELECT line_id, arrival_ts, p[1] AS province, p[2] AS city, CAST(trim(p[3], ' ') AS DOUBLE) AS money
FROM f
WHERE len(p) >= 3 AND regexp_full_match(trim(p[3], ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
"""

PARSE_ORDER_LINES_SQL = ORDERS_SQL

PROVINCE_CITY_MONEY_RUNNING_SQL = f"""
SELECT line_id, province, city,
       sum(money) OVER (PARTITION BY province, city ORDER BY line_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS money_total
FROM ({ORDERS_SQL})
"""

PROVINCE_CITY_MONEY_TOTALS_SQL = f"""
SELECT province, city, count(*)::BIGINT AS orders, sum(money) AS money_total
FROM ({ORDERS_SQL}) GROUP BY province, city
"""

PROVINCE_MONEY_RUNNING_FIRST_CITY_SQL = f"""
SELECT line_id, province,
       first(city) OVER (PARTITION BY province ORDER BY line_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS city,
       sum(money) OVER (PARTITION BY province ORDER BY line_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS money_total
FROM ({ORDERS_SQL})
"""

PROVINCE_MAX_MONEY_RUNNING_SQL = f"""
SELECT line_id, province,
       first(city) OVER (PARTITION BY province ORDER BY line_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS city,
       max(money) OVER (PARTITION BY province ORDER BY line_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS money_max
FROM ({ORDERS_SQL})
"""

PROVINCE_MIN_MONEY_RUNNING_SQL = f"""
SELECT line_id, province,
       first(city) OVER (PARTITION BY province ORDER BY line_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS city,
       min(money) OVER (PARTITION BY province ORDER BY line_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS money_min
FROM ({ORDERS_SQL})
"""

PROVINCE_MAX_BY_RUNNING_SQL = f"""
WITH r AS (
  SELECT line_id, province,
         max({{'m': money, 'id': line_id, 'c': city}}) OVER (PARTITION BY province ORDER BY line_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM ({ORDERS_SQL}))
SELECT line_id, province, b.id AS best_line_id, b.c AS best_city, b.m AS best_money FROM r
"""

PROVINCE_MIN_BY_RUNNING_SQL = f"""
WITH r AS (
  SELECT line_id, province,
         min({{'m': money, 'id': line_id, 'c': city}}) OVER (PARTITION BY province ORDER BY line_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM ({ORDERS_SQL}))
SELECT line_id, province, b.id AS best_line_id, b.c AS best_city, b.m AS best_money FROM r
"""

PROVINCE_BEST_ORDER_FINAL_SQL = f"""
WITH g AS (
  SELECT province, max({{'m': money, 'id': line_id, 'c': city}}) AS hi,
         min({{'m': money, 'id': line_id, 'c': city}}) AS lo
  FROM ({ORDERS_SQL}) GROUP BY province)
SELECT province, hi.id AS max_line_id, hi.c AS max_city, hi.m AS max_money,
       lo.id AS min_line_id, lo.c AS min_city, lo.m AS min_money FROM g
"""

PROVINCE_REVENUE_PER_MINUTE_SQL = f"""
SELECT province, make_timestamptz(epoch_us(arrival_ts) // 60000000 * 60000000) AS window_start,
       make_timestamptz(epoch_us(arrival_ts) // 60000000 * 60000000 + 60000000) AS window_end,
       count(*)::BIGINT AS orders, sum(money) AS money_total
FROM ({ORDERS_SQL}) GROUP BY 1, 2, 3
"""

PROVINCE_ORDER_SPIKES_SQL = f"""
WITH m AS (
  SELECT *, list(money) OVER (PARTITION BY province ORDER BY line_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS recent
  FROM ({ORDERS_SQL})),
t AS (SELECT *, CASE WHEN len(recent) = 20 THEN list_sort(recent)[10] END AS typical_money FROM m)
SELECT line_id, province, city, money, typical_money, coalesce(money > 10 * typical_money, false) AS is_spike FROM t
"""


def parse_orders(raw: DataFrame) -> Parsed:
    """Typed orders (line_id, arrival_ts, province, city, money) and rejects.

    Fields are split at every comma; province and city are kept as written;
    money is the third field without surrounding spaces, with an optional
    sign, fraction and exponent. Further fields are ignored.
    """
    line = F.col("line")
    three = has_fields(line, 3, drop_trailing_empty=False)
    money = parse_decimal(F.trim(nth_field(line, 3)))
    valid = line.isNotNull() & three & money.isNotNull()
    reason = first_failure(
        (line.isNotNull(), "null line"),
        (three, "fewer than 3 fields"),
        (money.isNotNull(), "money is not a number"),
    )
    typed = [F.col("line_id"), F.col("arrival_ts"), nth_field(line, 1).alias("province"),
             nth_field(line, 2).alias("city"), money.alias("money")]
    return split_valid(raw, valid, reason, typed)


def orders(spark: SparkSession, folder: str) -> DataFrame:
    return parse_orders(read_table(spark, folder, "order_lines")).rows


def parse_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed orders, one per distinct valid line_id, landed beside a table of rejects."""
    return parse_orders(read_table(spark, folder, "order_lines")).land(spark, "parse_order_lines")


def _scan(spark: SparkSession, folder: str, keys: list[str], aggs) -> DataFrame:
    raw = read_table(spark, folder, "order_lines")
    valid = parse_orders(raw).rows  # one per line_id; copies collapse map-side
    return keyed_scan(valid, keys, ["line_id"], aggs, choose_buckets(raw, "line_id"), dedup=False)


def province_city_money_running(spark: SparkSession, folder: str) -> DataFrame:
    """Running money total per (province, city), one row per order."""
    out = _scan(spark, folder, ["province", "city"], [running_sum("money", "money_total")])
    return out.select("line_id", "province", "city", "money_total")


def province_city_money_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and money total per (province, city)."""
    return orders(spark, folder).groupBy("province", "city").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("money").alias("money_total"))


def province_money_running_first_city(spark: SparkSession, folder: str) -> DataFrame:
    """Running money per province; city stays that of the province's first order."""
    out = _scan(spark, folder, ["province"],
                [running_first("city", "first_city", ["line_id"]), running_sum("money", "money_total")])
    return out.select("line_id", "province", F.col("first_city").alias("city"), "money_total")


def province_max_money_running(spark: SparkSession, folder: str) -> DataFrame:
    """Running maximum money per province, with the first order's city."""
    out = _scan(spark, folder, ["province"],
                [running_first("city", "first_city", ["line_id"]), running_max("money", "money_max")])
    return out.select("line_id", "province", F.col("first_city").alias("city"), "money_max")


def province_min_money_running(spark: SparkSession, folder: str) -> DataFrame:
    """Running minimum money per province, with the first order's city."""
    out = _scan(spark, folder, ["province"],
                [running_first("city", "first_city", ["line_id"]), running_min("money", "money_min")])
    return out.select("line_id", "province", F.col("first_city").alias("city"), "money_min")


def _best(col: str) -> list:
    return [F.col(f"{col}.line_id").alias("best_line_id"), F.col(f"{col}.city").alias("best_city"),
            F.col(f"{col}.money").alias("best_money")]


def province_max_by_running(spark: SparkSession, folder: str) -> DataFrame:
    """Whole order with the largest money so far per province; later ties win."""
    record = F.struct("money", "line_id", "city")
    out = _scan(spark, folder, ["province"], [running_max(record, "best")])
    return out.select("line_id", "province", *_best("best"))


def province_min_by_running(spark: SparkSession, folder: str) -> DataFrame:
    """Whole order with the smallest money so far per province; earlier ties win."""
    record = F.struct("money", "line_id", "city")
    out = _scan(spark, folder, ["province"], [running_min(record, "best")])
    return out.select("line_id", "province", *_best("best"))


def province_best_order_final(spark: SparkSession, folder: str) -> DataFrame:
    """Per province, the final largest and smallest orders as whole records."""
    record = F.struct("money", "line_id", "city")
    g = orders(spark, folder).groupBy("province").agg(F.max(record).alias("hi"), F.min(record).alias("lo"))
    return g.select("province",
                    F.col("hi.line_id").alias("max_line_id"), F.col("hi.city").alias("max_city"),
                    F.col("hi.money").alias("max_money"),
                    F.col("lo.line_id").alias("min_line_id"), F.col("lo.city").alias("min_city"),
                    F.col("lo.money").alias("min_money"))


def province_revenue_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and money per province in one-minute windows of arrival time."""
    g = orders(spark, folder).groupBy("province", F.window("arrival_ts", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("money").alias("money_total"))
    return g.select("province", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "orders", "money_total")


def province_order_spikes(spark: SparkSession, folder: str, remembered: int = 20, times: float = 10.0) -> DataFrame:
    """Each order with the typical money of its province's last ``remembered`` orders, and whether it is far above it.

    The typical money is the lower median; it is null, and nothing a spike,
    until the province has had that many orders.
    """
    raw = read_table(spark, folder, "order_lines")
    known = recent_values(parse_orders(raw).rows, ["province"], ["line_id"], "money", remembered, choose_buckets(raw, "line_id"))
    typical = F.when(F.size("recent") == remembered, F.element_at(F.array_sort("recent"), (remembered + 1) // 2))
    return known.withColumn("typical_money", typical).select(
        "line_id", "province", "city", "money", "typical_money",
        F.coalesce(F.col("money") > times * F.col("typical_money"), F.lit(False)).alias("is_spike"))
