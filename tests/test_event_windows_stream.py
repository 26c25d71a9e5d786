"""Streaming event-time windows: Spark's watermark closes windows between
micro-batches, so late rows are dropped one batch later than record by record."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kestrel.session import job_folder
from kestrel.streaming.event_windows import window_counts_stream


def run_batches(spark, batches, delay="2 seconds"):
    work = job_folder(spark, "test-ew")
    schema = "ms long, word string"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{work}/in/b{i:03d}")
    events = (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{work}/in/*")
              .withColumn("ts", F.timestamp_millis("ms")))
    out = window_counts_stream(events, ["word"], "ts", "5 seconds", None, delay)
    name = f"ew_{abs(hash(work)) % 10**8}"
    (out.writeStream.format("memory").queryName(name).outputMode("append")
     .trigger(availableNow=True).start().awaitTermination())
    epoch = dt.datetime(1970, 1, 1)
    return sorted((r.word, int((r.window_start - epoch).total_seconds() * 1000), r["count"])
                  for r in spark.table(name).collect())


@pytest.mark.parametrize("batches,expected_a", [
    ([[(1000, "a")], [(6999, "b")]], []),
    ([[(1000, "a")], [(7000, "b")]], [("a", 0, 1)]),
    ([[(1000, "a")], [(7000, "b")], [(7001, "b")], [(2000, "a")]], [("a", 0, 1)]),
])
def test_watermark_between_batches(spark, batches, expected_a):
    got = [r for r in run_batches(spark, batches) if r[0] == "a"]
    assert got == expected_a
