"""Count windows and processing-time sessions on streams."""

import datetime as dt
import time

from pyspark.sql import functions as F

from kestrel.session import job_folder
from kestrel.streaming.windows_state import count_windows_stream, proc_sessions_stream


def test_count_windows_stream_across_batches(spark):
    work = job_folder(spark, "test-cw")
    schema = "id long, w string, n long"
    batches = [[(i, "a", 1) for i in range(3)] + [(100, "b", 1)],
               [(i, "a", 1) for i in range(3, 11)] + [(101, "b", 1), (2, "a", 1)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{work}/in/b{i}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{work}/in/*")
    (count_windows_stream(stream, "w", "id", "n", 5).writeStream.format("memory").queryName("cw_keyed")
     .outputMode("append").trigger(availableNow=True).start().awaitTermination())
    got = sorted(tuple(r) for r in spark.table("cw_keyed").collect())
    assert got == [("a", 0, 5, 0, 4), ("a", 1, 5, 5, 9)]
    nums = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{work}/in/*")
    (count_windows_stream(nums, None, "id", "id", 5).writeStream.format("memory").queryName("cw_all")
     .outputMode("append").trigger(availableNow=True).start().awaitTermination())
    # Within a batch rows go in id order; across batches in arrival order:
    # (0, 1, 2, 100 | 3) and (4 .. 8); 9, 10 and 101 wait for a fifth row.
    assert [r.total for r in spark.table("cw_all").orderBy("window_index").collect()] == [106, 30]


def test_proc_sessions_close_on_idle_clock(spark):
    work = job_folder(spark, "test-ps")
    schema = "arrival long, k string, n long"
    t0 = dt.datetime(2031, 3, 2, 8, 0, 0)
    rows = [(0, "x", 1), (400_000, "x", 2), (5_000_000, "x", 3), (0, "y", 5)]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{work}/in/b0")
    stream = (spark.readStream.schema(schema).parquet(f"{work}/in/*")
              .withColumn("ts", F.timestamp_micros(F.unix_micros(F.lit(t0)) + F.col("arrival"))))
    q = (proc_sessions_stream(stream, "k", "ts", "n", 1.0).writeStream.format("memory").queryName("ps")
         .outputMode("append").trigger(processingTime="500 milliseconds").start())
    deadline = time.time() + 60
    while time.time() < deadline and spark.table("ps").count() < 3:
        time.sleep(0.5)
    q.stop()
    got = sorted((r.key, r.rows, r.total) for r in spark.table("ps").collect())
    assert got == [("x", 1, 3), ("x", 2, 3), ("y", 1, 5)]


def test_a_late_row_extends_its_session(spark):
    work = job_folder(spark, "test-late")
    schema = "ts timestamp, k string, n long"
    t0 = dt.datetime(2031, 3, 2, 8, 0, 0)
    for i, seconds in enumerate((10, 9, 14.5)):
        spark.createDataFrame([(t0 + dt.timedelta(seconds=seconds), "x", 1)], schema).coalesce(1).write.parquet(f"{work}/in/b{i}")
        time.sleep(0.05)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{work}/in/*")
    q = (proc_sessions_stream(stream, "k", "ts", "n", 5.0).writeStream.format("memory").queryName("late")
         .outputMode("append").trigger(processingTime="200 milliseconds").start())
    deadline = time.time() + 60
    while time.time() < deadline and spark.table("late").count() < 1:
        time.sleep(0.3)
    q.stop()
    got = [((r.session_end - r.session_start).total_seconds(), r.rows) for r in spark.table("late").collect()]
    assert got == [(10.5, 3)]
