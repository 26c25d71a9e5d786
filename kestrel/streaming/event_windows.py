"""Native streaming windows: event-time windows behind a watermark, and
processing-time windows on the live clock.

These run Spark's own streaming semantics: the watermark advances between
micro-batches (not between records), append mode emits a window once it
closes, and rows for closed windows are dropped. Windows still open when a
bounded input ends are not emitted in append mode. The batch jobs in
``kestrel.plans.ticks`` compute the record-by-record rule exactly instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.parsing import epoch_ms_to_ts, has_fields, nth_field, parse_long
from kestrel.plans.numbers import parse_numbers
from kestrel.session import job_folder
from kestrel.sinks.upsert_table import UpsertTable
from kestrel.sources.tables import read_table_stream
from kestrel.streaming.runner import state_partitions


def window_counts_stream(events: DataFrame, keys: list[str], ts: str, size: str, slide: str | None,
                         delay: str, measures: dict | None = None) -> DataFrame:
    """Streaming tumbling or sliding window aggregates behind a watermark.

    In append mode each window is emitted once, after the watermark passes
    its end; rows arriving for a closed window are dropped.
    """
    w = events.withWatermark(ts, delay)
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    aggs = measures or {"count": F.count(F.lit(1))}
    g = w.groupBy(*keys, win.alias("w")).agg(*[m.alias(n) for n, m in aggs.items()])
    return g.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *aggs)


def session_counts_stream(events: DataFrame, keys: list[str], ts: str, gap: str, delay: str) -> DataFrame:
    """Streaming session counts per keys behind a watermark of ``delay``."""
    w = events.withWatermark(ts, delay)
    g = w.groupBy(*keys, F.session_window(ts, gap).alias("s")).agg(F.count(F.lit(1)).alias("count"))
    return g.select(*keys, F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "count")


def tick_session_word_count_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed 5-second sessions of ticks behind a zero-delay watermark, as a stream runs them."""
    work = job_folder(spark, "tick_sessions_watermarked")
    raw = read_table_stream(spark, folder, "tick_lines").dropDuplicates(["line_id"])
    ticks = _stream_ticks(raw)
    out = session_counts_stream(ticks, ["word"], "event_ts", "5 seconds", "0 seconds")
    with state_partitions(spark):
        q = (out.writeStream.format("parquet").outputMode("append").option("path", f"{work}/out")
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{work}/out")


def _stream_ticks(raw: DataFrame) -> DataFrame:
    """Valid ticks of a tick-line stream (copies already dropped)."""
    line = F.col("line")
    ts = epoch_ms_to_ts(parse_long(nth_field(line, 1)))
    valid = has_fields(line, 2) & ts.isNotNull()
    return raw.filter(F.coalesce(valid, F.lit(False))).select(
        "line_id", ts.alias("event_ts"), nth_field(line, 2).alias("word"))


def live_clock_windows(lines: DataFrame, numbers: DataFrame) -> DataFrame:
    """Processing-time windows on ``current_timestamp()``: 10-second line counts
    and 5-second number sums, as (feed, key, window_start, window_end, value)."""
    now = F.current_timestamp()
    by_line = (lines.filter(F.col("line").isNotNull()).withColumn("proc_ts", now)
               .groupBy(F.col("line").alias("key"), F.window("proc_ts", "10 seconds").alias("w"))
               .agg(F.count(F.lit(1)).alias("value"))
               .select(F.lit("text_lines").alias("feed"), "key", "w", "value"))
    by_sum = (numbers.withColumn("proc_ts", now)
              .groupBy(F.window("proc_ts", "5 seconds").alias("w"))
              .agg(F.sum(F.col("n").cast("long")).alias("value"))
              .select(F.lit("number_lines").alias("feed"), F.lit(None).cast("string").alias("key"), "w", "value"))
    return by_line, by_sum


def proc_windows_live_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Run the live-clock window jobs over the line and number feeds once; return the windows."""
    work = job_folder(spark, "live_clock")
    lines = read_table_stream(spark, folder, "text_lines").dropDuplicates(["line_id"])
    nums = parse_numbers(read_table_stream(spark, folder, "number_lines")).rows
    by_line, by_sum = live_clock_windows(lines, nums)
    keys = ["feed", "key", "window_start"]
    for name, frame in (("lines", by_line), ("numbers", by_sum)):
        table = UpsertTable(f"{work}/{name}", keys)
        flat = frame.select("feed", "key", F.col("w.start").alias("window_start"),
                            F.col("w.end").alias("window_end"), "value")
        with state_partitions(spark):
            query = (flat.writeStream.outputMode("update")
                     .option("checkpointLocation", f"{work}/{name}-checkpoint")
                     .foreachBatch(lambda batch, batch_id, t=table: t.upsert(batch, batch_id))
                     .trigger(availableNow=True).start())
        query.awaitTermination()
    read = [UpsertTable(f"{work}/{n}", keys).read(spark) for n in ("lines", "numbers")]
    return read[0].unionByName(read[1]).select("feed", "key", "window_start", "window_end", "value")
