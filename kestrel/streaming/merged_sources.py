"""One streaming job over growing files and the line feed.

Both sources are read by one query, so its checkpoint holds the offsets of both
and they stop and resume together. How far each file has been cut into lines is
kept in a table: the next append, the offset after the last complete line and the
bytes of the unfinished one. A micro-batch writes its lines first and then this
table, each under its own number. If it is run again, it starts from the table as
it was before and writes the same.

Lines are cut by a distributed job per micro-batch, so one file may hold most of
the bytes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from kestrel.operators.dedup import one_per_delivery
from kestrel.plans.files import POISON_PREFIX
from kestrel.session import job_folder
from kestrel.sinks.upsert_table import UpsertTable
from kestrel.sources.files import chunk_positions, lines_at, unfinished_lines
from kestrel.sources.tables import read_table_stream
from kestrel.streaming.deliveries import SeenIds
from kestrel.streaming.runner import run_with_restarts
from kestrel.streaming.tail import MissingAppend

PROGRESS = "file_name string, next_append long, committed long, pending binary"
LINES = "origin string, file_name string, byte_offset long, line_id long, line string"


class FileProgress:
    """How far growing files have been cut into lines, kept at ``path`` across micro-batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(path, ["file_name"])
        self.table.seed(spark.createDataFrame([], PROGRESS))

    def advance(self, appends: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Lines (file_name, byte_offset, line) that ``appends`` complete, and the progress after them.

        Appends that earlier batches have brought are ignored. A gap in a file's
        appends raises ``MissingAppend``, as lines after it cannot be cut.
        """
        before = self.table.read(appends.sparkSession, batch_id)
        new = (appends.where("file_name is not null and append_no is not null")
               .select("file_name", "append_no", F.coalesce("chunk", F.lit(b"")).alias("chunk")).dropDuplicates(["file_name", "append_no"])
               .join(before.select("file_name", "next_append"), "file_name", "left")
               .where(F.col("append_no") >= F.coalesce("next_append", F.lit(0)))
               .persist(StorageLevel.DISK_ONLY))  # each use would read the whole micro-batch again, which may not fit memory
        try:
            touched, positions = self._place(before, new)
        finally:
            new.unpersist()

        def from_start(df: DataFrame, column: str) -> DataFrame:
            """Offsets count from the unfinished line; add where that began."""
            begun = touched.select("file_name", F.col("committed").alias("begun"))
            return df.join(begun, "file_name", "left").withColumn(column, F.col(column) + F.coalesce("begun", F.lit(0))).drop("begun")

        return from_start(lines_at(positions), "byte_offset"), from_start(unfinished_lines(positions), "committed")

    def _place(self, before: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The progress so far of files with ``new`` appends, and the positions of their unfinished lines and new chunks."""
        gap = (new.groupBy("file_name").agg(F.coalesce(F.max("next_append"), F.lit(0)).alias("next"), F.max("append_no").alias("last"), F.count("*").alias("n"))
               .where("last - next + 1 <> n").first())
        if gap:
            raise MissingAppend(f"{gap.file_name}: {gap.n} appends from {gap.next} to {gap.last}")
        touched = before.join(new.select("file_name").distinct(), "file_name", "left_semi").checkpoint()
        chunks = new.drop("next_append").unionByName(
            touched.select("file_name", (F.col("next_append") - 1).alias("append_no"), F.col("pending").alias("chunk")))
        return touched, chunk_positions(chunks).checkpoint()


def _write_batch(path: str, progress: FileProgress, seen: SeenIds, batch: DataFrame, batch_id: int) -> None:
    files, after = progress.advance(batch.where("origin = 'file'"), batch_id)
    feed = batch.where("origin = 'socket'").select("line_id", "line")
    fresh = seen.unseen(one_per_delivery(feed, "line_id"), batch_id).persist(StorageLevel.DISK_ONLY)
    poison = F.col("line").startswith(POISON_PREFIX)  # null for a null line, which is neither kept nor poison
    tagged = files.select(F.lit("file").alias("origin"), "file_name", "byte_offset", F.lit(None).cast("long").alias("line_id"), "line").unionByName(
        fresh.where(~poison).select(F.lit("socket").alias("origin"), "line_id", "line"), allowMissingColumns=True)
    try:
        tagged.write.mode("overwrite").parquet(f"{path}/lines/batch={batch_id}")
        fresh.where(poison).write.mode("overwrite").parquet(f"{path}/poison/batch={batch_id}")
        seen.remember(fresh, batch_id)
    finally:
        fresh.unpersist()
    progress.table.upsert(after, batch_id)


def start_merged_lines(appends: DataFrame, feed: DataFrame | None, path: str, available_now: bool = True,
                       processing_time: str = "30 seconds") -> StreamingQuery:
    """Start or resume the job: complete file lines and feed lines go to ``path/lines``, poison lines to ``path/poison``.

    ``feed`` may be left out. Feed lines that start with 'error' are poison: they
    are set aside with their ids, and the job goes on.
    """
    merged = appends.select(F.lit("file").alias("origin"), "file_name", "append_no", "chunk")
    if feed is None:
        merged = merged.withColumns({"line_id": F.lit(None).cast("long"), "line": F.lit(None).cast("string")})
    else:
        merged = merged.unionByName(feed.select(F.lit("socket").alias("origin"), "line_id", "line"), allowMissingColumns=True)
    write = partial(_write_batch, path, FileProgress(appends.sparkSession, f"{path}/progress"), SeenIds(f"{path}/seen"))
    writer = merged.writeStream.foreachBatch(write).option("checkpointLocation", f"{path}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """What the job at ``path`` has written so far."""
    return spark.read.schema(LINES).parquet(f"{path}/lines").select("origin", "file_name", "byte_offset", "line_id", "line")


def tail_growing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete line of every file: file_name, byte_offset, line."""
    work = job_folder(spark, "tail_growing_files")
    run_with_restarts(lambda: start_merged_lines(read_table_stream(spark, folder, "file_appends"), None, work))
    return read_lines(spark, work).select("file_name", "byte_offset", "line")


def tail_files_union_socket(spark: SparkSession, folder: str) -> DataFrame:
    """Tailed file lines tagged with their file, merged with the feed's lines; poison lines are set aside."""
    work = job_folder(spark, "tail_files_union_socket")
    run_with_restarts(lambda: start_merged_lines(read_table_stream(spark, folder, "file_appends"),
                                                 read_table_stream(spark, folder, "text_lines"), work))
    return read_lines(spark, work).select("origin", F.when(F.col("origin") == "file", F.concat("file_name", F.lit(" => "), "line"))
                                          .otherwise(F.col("line")).alias("text"))
