"""Running counts of a feed whose lines may arrive late, twice or in any order.

Counts follow ``line_id``, not arrival. The feed is kept in ranges of equal width
over ``line_id``. For each range the table holds the running counts within it and
one total per word; reading adds the totals of earlier ranges. A line that arrives
late therefore changes its own range only, and yet all later counts come out right.

A micro-batch rewrites the ranges for which it brings new lines, under its own
number. The list of ranges is written last, so a batch counts only once it is
whole. Lines that a range already has are left out: a replayed batch changes
nothing, and no list of seen deliveries is needed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.tokens import explode_tokens
from kestrel.operators.scan import MOST_BROADCAST
from kestrel.session import job_folder
from kestrel.sources.tables import read_table_stream

ROWS = "line_id long, pos int, word string, count long, range long, batch long"
TOTALS = "range long, word string, total long, batch long"
RANGES = "range long, batch long"
#: Up to this number of ranges, their folders are named one by one when they are read.
MOST_NAMED = 10_000


class LateCounts:
    """A table of running word counts at ``path``, in ranges of ``width`` line ids.

    A range is rewritten whole, so ``width`` times the words of a line should fit a task.
    """

    def __init__(self, path: str, width: int = 100_000):
        self.path, self.width = path.rstrip("/"), width

    def _read(self, spark: SparkSession, part: str, schema: str) -> DataFrame:
        """All versions of a part of the table; no rows before the first write."""
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{part}")
        if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            return spark.createDataFrame([], schema)
        return self._read_folders(spark, part, schema, [""])

    def _read_folders(self, spark: SparkSession, part: str, schema: str, folders: list[str]) -> DataFrame:
        """The given folders of a part of the table."""
        if not folders:
            return spark.createDataFrame([], schema)
        top = f"{self.path}/{part}"
        return spark.read.schema(schema).option("basePath", top).parquet(*[f"{top}/{folder}" for folder in folders])

    def _rows(self, spark: SparkSession, versions: DataFrame) -> DataFrame:
        """The rows of each range in ``versions``, as the batch given there wrote them; older ones are not read."""
        few = versions.orderBy("range").take(MOST_NAMED + 1)
        if len(few) > MOST_NAMED:
            return self._read(spark, "rows", ROWS).join(_small(versions), ["range", "batch"], "left_semi")
        return self._read_folders(spark, "rows", ROWS, [f"batch={v.batch}/range={v.range}" for v in few])

    def _totals(self, spark: SparkSession, versions: DataFrame) -> DataFrame:
        """The totals of each range in ``versions``. Batches whose ranges have all been written again are not read."""
        few = versions.select("batch").distinct().orderBy("batch").take(MOST_NAMED + 1)
        totals = (self._read(spark, "totals", TOTALS) if len(few) > MOST_NAMED
                  else self._read_folders(spark, "totals", TOTALS, [f"batch={v.batch}" for v in few]))
        return totals.join(_small(versions), ["range", "batch"], "left_semi")

    def _versions(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """The batch that wrote each range last."""
        ranges = self._read(spark, "ranges", RANGES)
        if before_batch is not None:
            ranges = ranges.where(F.col("batch") < before_batch)
        return ranges.groupBy("range").agg(F.max("batch").alias("batch"))

    def add(self, tokens: DataFrame, batch_id: int) -> None:
        """Take in (line_id, pos, word) of one micro-batch. Lines with equal ids must be copies."""
        spark = tokens.sparkSession
        tokens = tokens.where("line_id is not null").select("line_id", "pos", "word", F.floor(F.col("line_id") / self.width).alias("range"))
        ids = tokens.select("range", "line_id").distinct().persist()
        touched = self._versions(spark, batch_id).join(ids.select("range").distinct(), "range", "left_semi").persist()
        known = self._rows(spark, touched).select("range", "line_id").distinct()
        changed = ids.join(known, ["range", "line_id"], "left_anti").select("range").distinct().persist()
        if not changed.isEmpty():
            self._count(tokens.join(_small(changed), "range", "left_semi"), self._rows(spark, touched.join(changed, "range", "left_semi")), batch_id)
        changed.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/ranges/batch={batch_id}")
        for ranges in (ids, touched, changed):
            ranges.unpersist()

    def _count(self, tokens: DataFrame, stored: DataFrame, batch_id: int) -> None:
        """Write the running counts and the totals of whole ranges: their ``stored`` rows and new ``tokens``."""
        # One shuffle by range serves the search for copies, the count and the files.
        in_order = Window.partitionBy("range", "word").orderBy("line_id", "pos")
        place = F.struct("line_id", "pos")
        counted = (tokens.unionByName(stored.select(tokens.columns)).repartition("range")
                   .withColumn("copy", F.lag(place).over(in_order).eqNullSafe(place)).where("not copy").drop("copy")
                   .withColumn("count", F.row_number().over(in_order).cast("long")))
        counted.write.partitionBy("range").mode("overwrite").parquet(f"{self.path}/rows/batch={batch_id}")
        written = self._read_folders(tokens.sparkSession, "rows", ROWS, [f"batch={batch_id}"])
        totals = written.groupBy("range", "word").agg(F.max("count").alias("total"))
        totals.write.mode("overwrite").parquet(f"{self.path}/totals/batch={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Each word occurrence with the word's occurrences so far: line_id, pos, word, count."""
        versions = self._versions(spark)
        earlier = Window.partitionBy("word").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        before = self._totals(spark, versions).select("range", "word", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
        return self._rows(spark, versions).join(before, ["range", "word"]).select(
            "line_id", "pos", "word", (F.col("before") + F.col("count")).alias("count"))

    def read_totals(self, spark: SparkSession) -> DataFrame:
        """Each word's occurrences in the whole feed so far: word, count."""
        return self._totals(spark, self._versions(spark)).groupBy("word").agg(F.sum("total").alias("count"))


def _small(ranges: DataFrame) -> DataFrame:
    """``ranges`` to be broadcast where there are not too many, so that only their files are read."""
    return F.broadcast(ranges) if ranges.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST else ranges


def _add_lines(table: LateCounts, lines: DataFrame, batch_id: int) -> None:
    table.add(explode_tokens(lines.select("line_id", "line")), batch_id)


def start_late_counts(lines: DataFrame, table: LateCounts, checkpoint: str, available_now: bool = True,
                      processing_time: str = "30 seconds") -> StreamingQuery:
    """Start (or resume) counting a stream of (line_id, line) into ``table``."""
    writer = lines.writeStream.foreachBatch(partial(_add_lines, table)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def socket_word_count_running(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per word over the line feed, read as a stream: one row per word occurrence."""
    work = job_folder(spark, "socket_word_count_running")
    table = LateCounts(f"{work}/counts")
    start_late_counts(read_table_stream(spark, folder, "text_lines"), table, f"{work}/checkpoint").awaitTermination()
    return table.read(spark)
