"""Event-time jobs over device ticks (``event_ms,word``) and formatted
readings (``yyyy-MM-dd HH:mm:ss,n``).

Windowed jobs follow a per-record watermark: in line_id (arrival) order, the
watermark is the highest earlier event time minus the delay, and a record is
dropped from a window whose end - 1 ms is at or behind it. The prefix maximum
is computed over line_id buckets, so no step puts the whole feed in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.parsing import epoch_ms_to_ts, has_fields, nth_field, parse_datetime, parse_int, parse_long
from kestrel.operators.scan import choose_buckets
from kestrel.operators.sessions import session_aggregate, time_buckets
from kestrel.operators.windows import (
    ms_to_ts, time_window_aggregate, window_pairs, windowed_counts, with_watermark_ms)
from kestrel.plans.parsed import Parsed, first_failure, split_valid
from kestrel.sources.tables import read_table

SESSION_GAP_US = 5_000_000
# Share of raw rows parsed to place session time buckets (boundaries only).
BUCKET_SAMPLE = 0.02

# Valid ticks, one per line_id: fields split at ',' without trailing empty ones.
TICKS_SQL = """
WITH d AS (SELECT DISTINCT line_id, arrival_ts, line FROM tick_lines WHERE line IS NOT NULL),
f AS (SELECT line_id, arrival_ts,
             CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(line, ','), ',') END AS p FROM d)
SELECT line_id, arrival_ts, make_timestamptz(CAST(p[1] AS BIGINT) * 1000) AS event_ts, p[2] AS word,
       CAST(p[1] AS BIGINT) AS ms
FROM f WHERE len(p) >= 2 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
"""

PARSE_TICK_LINES_SQL = f"SELECT line_id, arrival_ts, event_ts, word FROM ({TICKS_SQL})"

# Watermark of each valid tick: highest earlier event ms (line_id order) minus 2000.
_TICK_WM_SQL = f"""
SELECT *, max(ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi
FROM ({TICKS_SQL})
"""

TICK_LATE_ROWS_AUDIT_SQL = f"""
SELECT line_id, word, event_ts, make_timestamptz((ms - (ms % 5000 + 5000) % 5000) * 1000) AS window_start,
       make_timestamptz((hi - 2000) * 1000) AS watermark_ts,
       COALESCE((ms - (ms % 5000 + 5000) % 5000) + 5000 - 1 <= hi - 2000, false) AS is_late
FROM ({_TICK_WM_SQL})
"""

TICK_TUMBLING_WORD_COUNT_SQL = f"""
WITH a AS (SELECT word, ms - (ms % 5000 + 5000) % 5000 AS s, hi FROM ({_TICK_WM_SQL}))
SELECT word, make_timestamptz(s * 1000) AS window_start, make_timestamptz((s + 5000) * 1000) AS window_end,
       count(*)::BIGINT AS count
FROM a WHERE NOT COALESCE(s + 4999 <= hi - 2000, false) GROUP BY word, s
"""

TICK_LATE_RECONCILIATION_SQL = f"""
WITH a AS (SELECT word, ms - (ms % 5000 + 5000) % 5000 AS s, hi FROM ({_TICK_WM_SQL})),
b AS (SELECT word, s, count(*) AS rows_all,
             count(*) FILTER (WHERE NOT COALESCE(s + 4999 <= hi - 2000, false)) AS rows_kept
      FROM a GROUP BY word, s)
SELECT word, make_timestamptz(s * 1000) AS window_start, rows_all::BIGINT AS rows_all,
       rows_kept::BIGINT AS rows_kept, (rows_all - rows_kept)::BIGINT AS rows_dropped FROM b
"""

TICK_TUMBLING_TOTAL_SQL = f"""
WITH a AS (SELECT ms - (ms % 5000 + 5000) % 5000 AS s, hi FROM ({_TICK_WM_SQL}))
SELECT make_timestamptz(s * 1000) AS window_start, make_timestamptz((s + 5000) * 1000) AS window_end,
       count(*)::BIGINT AS count
FROM a WHERE NOT COALESCE(s + 4999 <= hi, false) GROUP BY s
"""

TICK_SLIDING_WORD_COUNT_SQL = f"""
WITH a AS (SELECT word, ms - (ms % 5000 + 5000) % 5000 AS k, hi FROM ({_TICK_WM_SQL})),
w AS (SELECT word, k AS s, hi FROM a UNION ALL SELECT word, k - 5000 AS s, hi FROM a)
SELECT word, make_timestamptz(s * 1000) AS window_start, make_timestamptz((s + 10000) * 1000) AS window_end,
       count(*)::BIGINT AS count
FROM w WHERE NOT COALESCE(s + 9999 <= hi, false) GROUP BY word, s
"""

TICK_HOURLY_WORD_COUNTS_SQL = f"""
SELECT word, make_timestamptz(epoch_us(event_ts) // 3600000000 * 3600000000) AS window_start,
       make_timestamptz(epoch_us(event_ts) // 3600000000 * 3600000000 + 3600000000) AS window_end, count(*)::BIGINT AS count
FROM ({TICKS_SQL}) GROUP BY 1, 2, 3
"""

TICK_SESSION_WORD_COUNT_SQL = f"""
WITH b AS (SELECT word, ms, line_id,
                  CASE WHEN ms - lag(ms) OVER (PARTITION BY word ORDER BY ms, line_id) <= 5000 THEN 0 ELSE 1 END AS brk
           FROM ({TICKS_SQL})),
c AS (SELECT *, sum(brk) OVER (PARTITION BY word ORDER BY ms, line_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM b)
SELECT word, make_timestamptz(min(ms) * 1000) AS session_start, make_timestamptz((max(ms) + 5000) * 1000) AS session_end,
       count(*)::BIGINT AS count
FROM c GROUP BY word, sid
"""

TICK_SESSIONS_PER_FEED_HOUR_SQL = f"""
SELECT make_timestamptz(epoch_us(session_start) // 3600000000 * 3600000000) AS hour_start, count(*)::BIGINT AS sessions,
       count(DISTINCT word)::BIGINT AS words, sum(count)::BIGINT AS ticks,
       max((epoch_us(session_end) - epoch_us(session_start)) // 1000 - 5000)::BIGINT AS longest_ms
FROM ({TICK_SESSION_WORD_COUNT_SQL}) GROUP BY 1
"""


def parse_ticks(raw: DataFrame) -> Parsed:
    """Typed ticks (line_id, arrival_ts, event_ts, word, event_ms) and rejects.

    Fields are split at ',' without trailing empty fields; the first must be
    a signed 64-bit integer of epoch milliseconds, the second is the word as
    written; further fields are ignored.
    """
    line = F.col("line")
    two = has_fields(line, 2)
    ms = parse_long(nth_field(line, 1))
    ts = epoch_ms_to_ts(ms)
    valid = line.isNotNull() & two & ts.isNotNull()
    reason = first_failure((line.isNotNull(), "null line"),
                           (two, "fewer than 2 fields"),
                           (ms.isNotNull(), "time is not a 64-bit integer"),
                           (ts.isNotNull(), "time out of range"))
    return split_valid(raw, valid, reason, [F.col("line_id"), F.col("arrival_ts"), ts.alias("event_ts"),
                                            nth_field(line, 2).alias("word"), ms.alias("event_ms")])


def ticks(spark: SparkSession, folder: str) -> DataFrame:
    return parse_ticks(read_table(spark, folder, "tick_lines")).rows


def parse_tick_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ticks, one per distinct valid line_id, landed beside a table of rejects."""
    parsed = parse_ticks(read_table(spark, folder, "tick_lines"))
    return parsed.land(spark, "parse_tick_lines").select("line_id", "arrival_ts", "event_ts", "word")


def _watermarked_ticks(spark: SparkSession, folder: str, delay_ms: int) -> DataFrame:
    raw = read_table(spark, folder, "tick_lines")
    valid = parse_ticks(raw).rows  # one per line_id; copies collapse map-side
    return with_watermark_ms(valid, "line_id", "event_ms", delay_ms, choose_buckets(raw, "line_id"), dedup=False)


def tick_late_rows_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid tick with its 5-second window, the watermark and whether a
    2-second watermark drops it from that window."""
    pairs = window_pairs(_watermarked_ticks(spark, folder, 2000), "event_ms", 5000)
    return pairs.select("line_id", "word", "event_ts", ms_to_ts("window_start_ms").alias("window_start"),
                        ms_to_ts("watermark_ms").alias("watermark_ts"), "is_late")


def tick_tumbling_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count per word and 5-second event window behind a 2-second watermark."""
    pairs = window_pairs(_watermarked_ticks(spark, folder, 2000), "event_ms", 5000)
    return windowed_counts(pairs, ["word"], {"count": F.count(F.lit(1))})


def tick_late_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per word and 5-second window: all ticks, those a 2-second watermark keeps, and the dropped."""
    pairs = window_pairs(_watermarked_ticks(spark, folder, 2000), "event_ms", 5000)
    g = pairs.groupBy("word", "window_start_ms").agg(
        F.count(F.lit(1)).alias("rows_all"),
        F.count(F.when(~F.col("is_late"), F.lit(1))).alias("rows_kept"))
    return g.select("word", ms_to_ts("window_start_ms").alias("window_start"), "rows_all", "rows_kept",
                    (F.col("rows_all") - F.col("rows_kept")).alias("rows_dropped"))


def tick_tumbling_total(spark: SparkSession, folder: str) -> DataFrame:
    """Count of all ticks per 5-second event window behind a zero-delay watermark."""
    pairs = window_pairs(_watermarked_ticks(spark, folder, 0), "event_ms", 5000)
    return windowed_counts(pairs, [], {"count": F.count(F.lit(1))})


def tick_sliding_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count per word in 10-second windows sliding by 5, zero-delay watermark."""
    pairs = window_pairs(_watermarked_ticks(spark, folder, 0), "event_ms", 10000, 5000)
    return windowed_counts(pairs, ["word"], {"count": F.count(F.lit(1))})


def tick_hourly_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count of every valid tick per word and UTC hour of event time."""
    return time_window_aggregate(ticks(spark, folder), ["word"], "event_ts", "1 hour", None,
                                 {"count": F.count(F.lit(1))})


def tick_session_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per word, event-time sessions split by gaps over 5 seconds, with counts."""
    raw = read_table(spark, folder, "tick_lines")
    buckets = time_buckets(parse_ticks(raw.sample(fraction=BUCKET_SAMPLE, seed=17)).typed, "event_ts", BUCKET_SAMPLE)
    return session_aggregate(parse_ticks(raw).rows, ["word"], "event_ts", SESSION_GAP_US,
                             {"count": ("count", F.lit(1))}, width_us=buckets)


def tick_sessions_per_feed_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, words, ticks and the longest session per UTC hour in which sessions start."""
    length = F.unix_micros("session_end") - F.unix_micros("session_start") - SESSION_GAP_US
    per_word = (tick_session_word_count(spark, folder)
                .groupBy(F.date_trunc("hour", "session_start").alias("hour_start"), "word")
                .agg(F.count("*").alias("sessions"), F.sum("count").alias("ticks"), F.max(length).alias("longest")))
    return per_word.groupBy("hour_start").agg(
        F.sum("sessions").alias("sessions"), F.count("*").alias("words"), F.sum("ticks").alias("ticks"),
        F.floor(F.max("longest") / 1000).cast("long").alias("longest_ms"))


# Valid readings, one per line_id: strict UTC date-time and a 32-bit count.
READINGS_SQL = r"""
WITH d AS (SELECT DISTINCT line_id, arrival_ts, line FROM stamped_lines WHERE line IS NOT NULL),
f AS (SELECT line_id, arrival_ts,
             CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(line, ','), ',') END AS p FROM d)
SELECT line_id, arrival_ts, CAST(strptime(p[1], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AT TIME ZONE 'UTC' AS event_ts,
       CAST(p[2] AS INTEGER) AS n,
       epoch_ms(CAST(strptime(p[1], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)) AS ms
FROM f
WHERE len(p) >= 2
  AND regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(p[1], '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND strftime(try_strptime(p[1], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = p[1]
  AND regexp_full_match(p[2], '[+-]?[0-9]+')
  AND TRY_CAST(p[2] AS BIGINT) BETWEEN -2147483648 AND 2147483647
"""

PARSE_STAMPED_LINES_SQL = f"SELECT line_id, arrival_ts, event_ts, n FROM ({READINGS_SQL})"

_READING_WM_SQL = f"""
SELECT *, max(ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi
FROM ({READINGS_SQL})
"""

STAMPED_TUMBLING_TOTAL_SQL = f"""
WITH a AS (SELECT n, ms - (ms % 5000 + 5000) % 5000 AS s, hi FROM ({_READING_WM_SQL}))
SELECT make_timestamptz(s * 1000) AS window_start, make_timestamptz((s + 5000) * 1000) AS window_end,
       sum(n)::BIGINT AS total
FROM a WHERE NOT COALESCE(s + 4999 <= hi, false) GROUP BY s
"""

STAMPED_SLIDING_TOTAL_SQL = f"""
WITH a AS (SELECT n, ms - (ms % 5000 + 5000) % 5000 AS k, hi FROM ({_READING_WM_SQL})),
w AS (SELECT n, k AS s, hi FROM a UNION ALL SELECT n, k - 5000 AS s, hi FROM a)
SELECT make_timestamptz(s * 1000) AS window_start, make_timestamptz((s + 10000) * 1000) AS window_end,
       sum(n)::BIGINT AS total
FROM w WHERE NOT COALESCE(s + 9999 <= hi, false) GROUP BY s
"""

STAMPED_SESSION_TOTAL_SQL = f"""
WITH b AS (SELECT n, ms, line_id,
                  CASE WHEN ms - lag(ms) OVER (ORDER BY ms, line_id) <= 5000 THEN 0 ELSE 1 END AS brk
           FROM ({READINGS_SQL})),
c AS (SELECT *, sum(brk) OVER (ORDER BY ms, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM b)
SELECT make_timestamptz(min(ms) * 1000) AS session_start, make_timestamptz((max(ms) + 5000) * 1000) AS session_end,
       count(*)::BIGINT AS rows, sum(n)::BIGINT AS total
FROM c GROUP BY sid
"""


def parse_readings(raw: DataFrame) -> Parsed:
    """Typed readings (line_id, arrival_ts, event_ts, n, event_ms) and rejects.

    The first field must be exactly ``yyyy-MM-dd HH:mm:ss`` naming a real
    UTC instant; the second a 32-bit integer with no spaces.
    """
    line = F.col("line")
    two = has_fields(line, 2)
    ts = parse_datetime(nth_field(line, 1))
    n = parse_int(nth_field(line, 2))
    valid = line.isNotNull() & two & ts.isNotNull() & n.isNotNull()
    reason = first_failure((line.isNotNull(), "null line"),
                           (two, "fewer than 2 fields"),
                           (ts.isNotNull(), "not a yyyy-MM-dd HH:mm:ss date-time"),
                           (n.isNotNull(), "count is not a 32-bit integer"))
    return split_valid(raw, valid, reason, [F.col("line_id"), F.col("arrival_ts"), ts.alias("event_ts"),
                                            n.alias("n"), F.unix_millis(ts).alias("event_ms")])


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return parse_readings(read_table(spark, folder, "stamped_lines")).rows


def parse_stamped_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings, one per distinct valid line_id, landed beside a table of rejects."""
    parsed = parse_readings(read_table(spark, folder, "stamped_lines"))
    return parsed.land(spark, "parse_stamped_lines").select("line_id", "arrival_ts", "event_ts", "n")


def _watermarked_readings(spark: SparkSession, folder: str, delay_ms: int) -> DataFrame:
    raw = read_table(spark, folder, "stamped_lines")
    valid = parse_readings(raw).rows  # one per line_id; copies collapse map-side
    return with_watermark_ms(valid, "line_id", "event_ms", delay_ms, choose_buckets(raw, "line_id"), dedup=False)


def stamped_tumbling_total(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of readings per 5-second event window behind a zero-delay watermark."""
    pairs = window_pairs(_watermarked_readings(spark, folder, 0), "event_ms", 5000)
    return windowed_counts(pairs, [], {"total": F.sum(F.col("n").cast("long"))})


def stamped_sliding_total(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of readings in 10-second windows sliding by 5, zero-delay watermark."""
    pairs = window_pairs(_watermarked_readings(spark, folder, 0), "event_ms", 10000, 5000)
    return windowed_counts(pairs, [], {"total": F.sum(F.col("n").cast("long"))})


def stamped_session_total(spark: SparkSession, folder: str) -> DataFrame:
    """Keyless event-time sessions of readings split by gaps over 5 seconds."""
    raw = read_table(spark, folder, "stamped_lines")
    buckets = time_buckets(parse_readings(raw.sample(fraction=BUCKET_SAMPLE, seed=17)).typed, "event_ts", BUCKET_SAMPLE)
    return session_aggregate(parse_readings(raw).rows, [], "event_ts", SESSION_GAP_US,
                             {"rows": ("count", F.lit(1)), "total": ("sum", F.col("n").cast("long"))},
                             width_us=buckets)


# Lateness of ticks: arrival minus event time, in ranges that bracket the
# usual watermark delays (upper bounds in milliseconds; the last is open).
LATENESS_BOUNDS_MS = [0, 1_000, 2_000, 10_000, 60_000, 600_000, 3_600_000]

TICK_LATENESS_PROFILE_SQL = f"""
WITH d AS (SELECT (epoch_us(arrival_ts) // 1000) - (epoch_us(event_ts) // 1000) AS late_ms FROM ({TICKS_SQL})),
b AS (SELECT CASE {" ".join(f"WHEN late_ms < {b} THEN {i}" for i, b in enumerate(LATENESS_BOUNDS_MS))}
                  ELSE {len(LATENESS_BOUNDS_MS)} END AS bucket FROM d),
c AS (SELECT bucket, count(*) AS rows FROM b GROUP BY bucket)
SELECT CAST(bucket AS INTEGER) AS bucket,
       CASE WHEN bucket = 0 THEN NULL ELSE CAST([{", ".join(str(b) for b in LATENESS_BOUNDS_MS)}][bucket] AS BIGINT) END AS from_ms,
       CASE WHEN bucket = {len(LATENESS_BOUNDS_MS)} THEN NULL
            ELSE CAST([{", ".join(str(b) for b in LATENESS_BOUNDS_MS)}][bucket + 1] AS BIGINT) END AS below_ms,
       rows::BIGINT AS rows,
       (sum(rows) OVER (ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS rows_up_to
FROM c
"""


def tick_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How late valid ticks arrive (arrival minus event time), in ranges.

    One row per lateness range: ``bucket``, its bounds ``from_ms`` (null for
    "ahead of arrival") and ``below_ms`` (null for the open last range),
    ``rows`` and ``rows_up_to`` (rows in this and all earlier ranges). The
    share kept by a watermark delay d is roughly ``rows_up_to`` of the range
    ending at d over all rows, which helps choose the delay.
    """
    t = ticks(spark, folder)
    late_ms = F.floor(F.unix_micros("arrival_ts") / 1000) - F.floor(F.unix_micros("event_ts") / 1000)
    bucket = F.lit(len(LATENESS_BOUNDS_MS))
    for i, bound in reversed(list(enumerate(LATENESS_BOUNDS_MS))):
        bucket = F.when(late_ms < bound, F.lit(i)).otherwise(bucket)
    counts = t.select(bucket.cast("int").alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))
    bounds = [None] + LATENESS_BOUNDS_MS + [None]
    lower = F.element_at(F.array(*[F.lit(b).cast("long") for b in bounds]), F.col("bucket") + 1)
    upper = F.element_at(F.array(*[F.lit(b).cast("long") for b in bounds]), F.col("bucket") + 2)
    # A handful of ranges: ordering them needs no data shuffle.
    running = F.sum("rows").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0))
    return counts.select("bucket", lower.alias("from_ms"), upper.alias("below_ms"), "rows",
                         running.alias("rows_up_to"))
