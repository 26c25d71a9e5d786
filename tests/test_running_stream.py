"""Streaming running aggregates equal the batch scan, however batches are cut."""

import os

from pyspark.sql import functions as F

from kestrel.operators.scan import keyed_scan, running_first, running_max, running_min, running_sum
from kestrel.plans.orders import parse_orders
from kestrel.session import job_folder
from kestrel.sources.tables import read_table
from kestrel.streaming.running import running_stream


def test_orders_running_stream_matches_batch(spark, data_root):
    folder = os.path.join(data_root, "odd")
    orders = parse_orders(read_table(spark, folder, "order_lines")).rows.select("line_id", "province", "city", "money")
    work = job_folder(spark, "test-running-stream")
    cut = orders.approxQuantile("line_id", [0.3, 0.7], 0.0)
    parts = [orders.filter(F.col("line_id") <= cut[0]),
             orders.filter((F.col("line_id") > cut[0]) & (F.col("line_id") <= cut[1])),
             orders.filter(F.col("line_id") > cut[1])]
    for i, part in enumerate(parts):
        part.write.parquet(f"{work}/in/p{i}")
    stream = spark.readStream.schema(orders.schema).option("maxFilesPerTrigger", "1").parquet(f"{work}/in/*")
    specs = {"total": ("sum", "money"), "hi": ("max", "money"), "lo": ("min", "money"),
             "first_city": ("first", "city"), "best": ("max_by", ("money", "city")),
             "worst": ("min_by", ("money", "city"))}
    (running_stream(stream, "province", "line_id", specs).writeStream.format("parquet")
     .option("path", f"{work}/out").option("checkpointLocation", f"{work}/ck")
     .trigger(availableNow=True).start().awaitTermination())
    got = {r.line_id: (round(r.total, 6), r.hi, r.lo, r.first_city, r.best.line_id, r.worst.line_id)
           for r in spark.read.parquet(f"{work}/out").collect()}
    batch = keyed_scan(orders, ["province"], ["line_id"], [
        running_sum("money", "total"), running_max("money", "hi"), running_min("money", "lo"),
        running_first("city", "first_city", ["line_id"]),
        running_max(F.struct("money", "line_id", "city"), "best"),
        running_min(F.struct("money", "line_id", "city"), "worst")], width=7)
    exp = {r.line_id: (round(r.total, 6), r.hi, r.lo, r.first_city, r.best.line_id, r.worst.line_id)
           for r in batch.collect()}
    assert got == exp
