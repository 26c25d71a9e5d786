"""Whole-line jobs over the line feed: processing-time windows and sessions
keyed by the line text, count windows per line, and per-feed activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.tokens import token_count
from kestrel.operators.count_windows import count_windows
from kestrel.operators.dedup import one_per_delivery
from kestrel.operators.scan import choose_buckets
from kestrel.operators.sessions import session_aggregate
from kestrel.operators.windows import time_window_aggregate
from kestrel.sources.tables import read_table

SESSION_GAP_US = 5_000_000

_LINES_SQL = "SELECT DISTINCT line_id, arrival_ts, line FROM text_lines WHERE line IS NOT NULL"

PROC_TUMBLING_LINE_COUNT_SQL = f"""
SELECT line, make_timestamptz(epoch_us(arrival_ts) // 10000000 * 10000000) AS window_start,
       make_timestamptz(epoch_us(arrival_ts) // 10000000 * 10000000 + 10000000) AS window_end, count(*)::BIGINT AS count
FROM ({_LINES_SQL}) GROUP BY 1, 2, 3
"""

PROC_SLIDING_LINE_COUNT_SQL = f"""
WITH b AS (SELECT line, epoch_us(arrival_ts) // 10000000 AS k FROM ({_LINES_SQL})),
w AS (SELECT line, k AS s FROM b UNION ALL SELECT line, k - 1 AS s FROM b)
SELECT line, make_timestamptz(s * 10000000) AS window_start, make_timestamptz(s * 10000000 + 20000000) AS window_end,
       count(*)::BIGINT AS count
FROM w GROUP BY line, s
"""

PROC_SESSION_LINE_COUNT_SQL = f"""
WITH a AS (SELECT line, line_id, epoch_us(arrival_ts) AS t FROM ({_LINES_SQL})),
b AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY line ORDER BY t, line_id) <= 5000000 THEN 0 ELSE 1 END AS brk FROM a),
c AS (SELECT *, sum(brk) OVER (PARTITION BY line ORDER BY t, line_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM b)
SELECT line, make_timestamptz(min(t)) AS session_start, make_timestamptz(max(t) + 5000000) AS session_end,
       count(*)::BIGINT AS count
FROM c GROUP BY line, sid
"""

COUNT_WINDOW_PER_LINE_SQL = f"""
WITH r AS (SELECT line, line_id, row_number() OVER (PARTITION BY line ORDER BY line_id) - 1 AS i FROM ({_LINES_SQL}))
SELECT line, (i // 5)::BIGINT AS window_index, count(*)::BIGINT AS total,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM r GROUP BY line, i // 5 HAVING count(*) = 5
"""

FEED_ACTIVITY_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT line_id, feed, arrival_ts, line FROM text_lines),
a AS (SELECT feed, line_id, epoch_us(arrival_ts) AS t,
             CASE WHEN line IS NULL THEN 0 WHEN line = '' THEN 1 WHEN rtrim(line, ' ') = '' THEN 0
                  ELSE len(string_split(rtrim(line, ' '), ' ')) END AS words FROM d),
b AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY feed ORDER BY t, line_id) <= 5000000 THEN 0 ELSE 1 END AS brk FROM a),
c AS (SELECT *, sum(brk) OVER (PARTITION BY feed ORDER BY t, line_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM b)
SELECT feed, make_timestamptz(min(t)) AS session_start, make_timestamptz(max(t) + 5000000) AS session_end,
       count(*)::BIGINT AS lines, sum(words)::BIGINT AS words
FROM c GROUP BY feed, sid
"""


def non_null_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered non-null line: line_id, arrival_ts, line."""
    raw = read_table(spark, folder, "text_lines").select("line_id", "arrival_ts", "line")
    return one_per_delivery(raw.filter(F.col("line").isNotNull()))


def proc_tumbling_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count per whole line and 10-second window of arrival time."""
    return time_window_aggregate(non_null_lines(spark, folder), ["line"], "arrival_ts", "10 seconds", None,
                                 {"count": F.count(F.lit(1))})


def proc_sliding_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count per whole line in 20-second arrival windows sliding every 10 seconds."""
    return time_window_aggregate(non_null_lines(spark, folder), ["line"], "arrival_ts", "20 seconds",
                                 "10 seconds", {"count": F.count(F.lit(1))})


def proc_session_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per whole line, arrival-time sessions closed by 5 seconds without it."""
    return session_aggregate(non_null_lines(spark, folder), ["line"], "arrival_ts", SESSION_GAP_US,
                             {"count": ("count", F.lit(1))})


def count_window_per_line(spark: SparkSession, folder: str, size: int = 5) -> DataFrame:
    """Per whole line, each full group of ``size`` consecutive occurrences."""
    raw = read_table(spark, folder, "text_lines")
    lines = one_per_delivery(raw.select("line_id", "line").filter(F.col("line").isNotNull()))
    out = count_windows(lines, ["line"], "line_id", size, choose_buckets(raw, "line_id"),
                        {"total": F.count(F.lit(1))}, dedup=False)
    return out.select("line", "window_index", "total", "first_line_id", "last_line_id")


def feed_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, arrival sessions split by pauses over 5 seconds: lines and words."""
    raw = read_table(spark, folder, "text_lines")
    rows = one_per_delivery(raw.select("line_id", "feed", "arrival_ts", token_count("line").alias("n_words")))
    return session_aggregate(rows, ["feed"], "arrival_ts", SESSION_GAP_US,
                             {"lines": ("count", F.lit(1)), "words": ("sum", F.col("n_words"))})
