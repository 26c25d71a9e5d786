"""Number feed jobs: parsing, even filter, even/odd routing, count windows,
processing-time windows and the two-sided co-map with the line feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.parsing import parse_int
from kestrel.operators.count_windows import count_windows
from kestrel.operators.dedup import one_per_delivery
from kestrel.operators.routing import connect_map, select_tags, tag_rows
from kestrel.operators.scan import choose_buckets
from kestrel.operators.sessions import session_aggregate
from kestrel.operators.windows import time_window_aggregate
from kestrel.plans.parsed import Parsed, first_failure, split_valid
from kestrel.sources.tables import read_table

SESSION_GAP_US = 5_000_000

# Valid numbers of the feed, one per line_id.
NUMBERS_SQL = """
SELECT DISTINCT line_id, arrival_ts, CAST(line AS INTEGER) AS n FROM number_lines
WHERE regexp_full_match(line, '[+-]?[0-9]+')
  AND TRY_CAST(line AS BIGINT) BETWEEN -2147483648 AND 2147483647
"""

PARSE_NUMBER_LINES_SQL = NUMBERS_SQL

NUMBER_LINES_KEEP_EVEN_SQL = f"SELECT line_id, n FROM ({NUMBERS_SQL}) WHERE n % 2 = 0"

SPLIT_EVEN_ODD_SQL = f"""
SELECT line_id, n, CASE WHEN n % 2 = 0 THEN 'even' ELSE 'odd' END AS tag FROM ({NUMBERS_SQL})
"""

COUNT_WINDOW_NUMBER_SUM_SQL = f"""
WITH r AS (SELECT line_id, n, row_number() OVER (ORDER BY line_id) - 1 AS i FROM ({NUMBERS_SQL}))
SELECT (i // 5)::BIGINT AS window_index, sum(n)::BIGINT AS total,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM r GROUP BY i // 5 HAVING count(*) = 5
"""

PROC_TUMBLING_NUMBER_SUM_SQL = f"""
SELECT make_timestamptz(epoch_us(arrival_ts) // 5000000 * 5000000) AS window_start,
       make_timestamptz(epoch_us(arrival_ts) // 5000000 * 5000000 + 5000000) AS window_end,
       sum(n)::BIGINT AS total
FROM ({NUMBERS_SQL}) GROUP BY 1, 2
"""

PROC_SLIDING_NUMBER_SUM_SQL = f"""
WITH b AS (SELECT n, epoch_us(arrival_ts) // 10000000 AS k FROM ({NUMBERS_SQL})),
w AS (SELECT n, k AS s FROM b UNION ALL SELECT n, k - 1 AS s FROM b)
SELECT make_timestamptz(s * 10000000) AS window_start, make_timestamptz(s * 10000000 + 20000000) AS window_end,
       sum(n)::BIGINT AS total
FROM w GROUP BY s
"""

PROC_SESSION_NUMBER_SUM_SQL = f"""
WITH a AS (SELECT n, epoch_us(arrival_ts) AS t, line_id FROM ({NUMBERS_SQL})),
b AS (SELECT *, CASE WHEN t - lag(t) OVER (ORDER BY t, line_id) <= 5000000 THEN 0 ELSE 1 END AS brk FROM a),
c AS (SELECT *, sum(brk) OVER (ORDER BY t, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM b)
SELECT make_timestamptz(min(t)) AS session_start, make_timestamptz(max(t) + 5000000) AS session_end,
       count(*)::BIGINT AS rows, sum(n)::BIGINT AS total
FROM c GROUP BY sid
"""

CONNECT_CO_MAP_SQL = f"""
SELECT 'number_lines' AS origin, line_id, CAST(CAST(n AS BIGINT) * 10 AS VARCHAR) AS value FROM ({NUMBERS_SQL})
UNION ALL
SELECT DISTINCT 'text_lines' AS origin, line_id, upper(line) AS value FROM text_lines WHERE line IS NOT NULL
"""


def parse_numbers(raw: DataFrame) -> Parsed:
    """Typed numbers (line_id, arrival_ts, n int) and rejects.

    Valid: the whole line is an optional sign and ASCII digits within the
    32-bit range; no spaces, fractions or other digits.
    """
    n = parse_int(F.col("line"))
    reason = first_failure((F.col("line").isNotNull(), "null line"),
                           (n.isNotNull(), "not a 32-bit integer"))
    return split_valid(raw, n.isNotNull(), reason, [F.col("line_id"), F.col("arrival_ts"), n.alias("n")])


def numbers(spark: SparkSession, folder: str) -> DataFrame:
    return parse_numbers(read_table(spark, folder, "number_lines")).rows


def parse_number_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed numbers, one per distinct valid line_id, landed beside a table of rejects."""
    return parse_numbers(read_table(spark, folder, "number_lines")).land(spark, "parse_number_lines")


def number_lines_keep_even(spark: SparkSession, folder: str) -> DataFrame:
    """Valid numbers whose remainder by 2 is 0 (0 and -4 included)."""
    return numbers(spark, folder).filter(F.col("n") % 2 == 0).select("line_id", "n")


def split_even_odd(spark: SparkSession, folder: str, selected: tuple[str, ...] = ("even", "odd")) -> DataFrame:
    """Tag numbers 'even' or 'odd' and keep those with a selected tag, once each."""
    rules = {"even": F.col("n") % 2 == 0, "odd": F.col("n") % 2 != 0}
    tagged = select_tags(tag_rows(numbers(spark, folder), rules), list(selected))
    return tagged.select("line_id", "n", F.element_at("tags", 1).alias("tag"))


def count_window_number_sum(spark: SparkSession, folder: str, size: int = 5) -> DataFrame:
    """Sum of each full group of ``size`` consecutive valid numbers in line_id order."""
    raw = read_table(spark, folder, "number_lines")
    valid = parse_numbers(raw).rows  # one per line_id; copies collapse map-side
    out = count_windows(valid, [], "line_id", size, choose_buckets(raw, "line_id"),
                        {"total": F.sum(F.col("n").cast("long"))}, dedup=False)
    return out.select("window_index", "total", "first_line_id", "last_line_id")


def proc_tumbling_number_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of numbers per 5-second window of arrival time."""
    return time_window_aggregate(numbers(spark, folder), [], "arrival_ts", "5 seconds", None,
                                 {"total": F.sum(F.col("n").cast("long"))})


def proc_sliding_number_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of numbers in 20-second windows of arrival time sliding every 10 seconds."""
    return time_window_aggregate(numbers(spark, folder), [], "arrival_ts", "20 seconds", "10 seconds",
                                 {"total": F.sum(F.col("n").cast("long"))})


def proc_session_number_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of arrival time split by pauses over 5 seconds: rows and sum."""
    return session_aggregate(numbers(spark, folder), [], "arrival_ts", SESSION_GAP_US,
                             {"rows": ("count", F.lit(1)), "total": ("sum", F.col("n").cast("long"))})


def connect_co_map(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers become the text of n * 10; lines become upper case; one output type."""
    nums = numbers(spark, folder)
    lines = one_per_delivery(read_table(spark, folder, "text_lines").select("line_id", "line")) \
        .filter(F.col("line").isNotNull())
    return connect_map(
        nums, lambda d: d.select(F.lit("number_lines").alias("origin"), "line_id",
                                 (F.col("n").cast("long") * 10).cast("string").alias("value")),
        lines, lambda d: d.select(F.lit("text_lines").alias("origin"), "line_id",
                                  F.upper("line").alias("value")))
