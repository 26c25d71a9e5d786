"""A compact memory of what a feed has delivered, across micro-batches and restarts.

Ids that follow each other closely are kept as spans from a first to a last id, in
one row per range of ids. A feed with few gaps needs a handful of spans where a
streaming ``dropDuplicates`` keeps a row of state for each id for ever.

A micro-batch writes the ranges that it changes under its own number, after its
rows. If it is run again it sees the memory as it was before, and writes the same.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.dedup import one_per_delivery

SPANS = "range long, spans array<struct<first:long,last:long>>, batch long"


class SeenIds:
    """Ids seen so far at ``path``, in ranges of ``width`` ids; a range has at most half as many spans."""

    def __init__(self, path: str, id_column: str = "line_id", width: int = 1 << 16):
        self.path, self.id, self.width = path.rstrip("/"), id_column, width

    def spans(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """The spans of each range as the last batch left them, or the last one before ``before_batch``."""
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            return spark.createDataFrame([], SPANS).drop("batch")
        written = spark.read.schema(SPANS).parquet(self.path)
        if before_batch is not None:
            written = written.where(F.col("batch") < before_batch)
        return written.groupBy("range").agg(F.max_by("spans", "batch").alias("spans"))

    def unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """``rows`` whose ids no earlier batch has brought. Rows without an id are left out."""
        known = self.spans(rows.sparkSession, batch_id).withColumnRenamed("range", "_range").withColumnRenamed("spans", "_spans")
        own = F.col(self.id)
        seen = F.exists("_spans", lambda span: own.between(span["first"], span["last"]))
        return (rows.where(own.isNotNull()).withColumn("_of", F.floor(own / self.width)).join(known, F.col("_of") == F.col("_range"), "left")
                .where(~F.coalesce(seen, F.lit(False))).drop("_of", "_range", "_spans"))

    def remember(self, rows: DataFrame, batch_id: int) -> None:
        """Add the ids of ``rows`` to the memory, as batch ``batch_id``."""
        new = rows.where(F.col(self.id).isNotNull()).select(
            F.floor(F.col(self.id) / self.width).alias("range"), F.col(self.id).alias("first"), F.col(self.id).alias("last")).distinct()
        old = self.spans(rows.sparkSession, batch_id).join(new.select("range").distinct(), "range", "left_semi").select("range", F.inline("spans"))
        order = Window.partitionBy("range").orderBy("first")
        reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
        joined = (old.unionByName(new).withColumn("starts", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
                  .withColumn("span", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                  .groupBy("range", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
                  .groupBy("range").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans")))
        joined.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")


def _land(seen: SeenIds, path: str, batch: DataFrame, batch_id: int) -> None:
    target = f"{path}/batch={batch_id}"
    seen.unseen(one_per_delivery(batch, seen.id), batch_id).write.mode("overwrite").parquet(target)
    seen.remember(batch.sparkSession.read.schema(batch.schema).parquet(target), batch_id)


def start_landing(stream: DataFrame, path: str, seen: SeenIds, checkpoint: str, available_now: bool = True,
                  processing_time: str = "30 seconds") -> StreamingQuery:
    """Land each delivery of ``stream`` once at ``path``, whichever batch or run its copies come in."""
    writer = stream.writeStream.foreachBatch(partial(_land, seen, path)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()
