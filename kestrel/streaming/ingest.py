"""Resumable ingest of the line feed into a landed Parquet table.

The stream is read with a fixed schema. Redeliveries are dropped by a
stateful de-duplication on line_id, so a copy is dropped even when it comes
in a later micro-batch or a later run. The Parquet file sink commits each
micro-batch through its metadata log, and the checkpoint records which input
files were read: a stopped job resumes with only unseen files, and a
replayed micro-batch is never landed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kestrel.session import job_folder
from kestrel.sources.tables import read_table_stream
from kestrel.streaming.deliveries import SeenIds, start_landing
from kestrel.streaming.runner import run_until_done

# The landed table: one row per distinct line_id, values unchanged.
INGEST_TEXT_LINES_SQL = "SELECT DISTINCT line_id, feed, arrival_ts, line FROM text_lines"


def drop_redeliveries(stream: DataFrame, ids: list[str], horizon: str | None = None,
                      time_column: str = "arrival_ts") -> DataFrame:
    """Drop copies of a delivery across micro-batches and runs.

    Without ``horizon`` every id is remembered (exact; state grows with the
    number of ids). With ``horizon`` (such as ``"10 minutes"``) ids are
    forgotten once the watermark on ``time_column`` passes them, which
    bounds the state, as long as copies arrive within the horizon; rows
    older than the watermark are dropped too.
    """
    if horizon is None:
        return stream.dropDuplicates(ids)
    return stream.withWatermark(time_column, horizon).dropDuplicatesWithinWatermark(ids)


def start_ingest(spark: SparkSession, source_folder: str, table_path: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None,
                 processing_time: str | None = None, dedup_horizon: str | None = None) -> StreamingQuery:
    """Start landing ``text_lines`` files of ``source_folder`` into ``table_path``."""
    stream = read_table_stream(spark, source_folder, "text_lines", max_files_per_trigger)
    deduped = drop_redeliveries(stream, ["line_id"], dedup_horizon)
    writer = (deduped.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Land the line feed once per line_id and return the landed table.

    Seen ids are kept as spans, which a nearly gapless feed keeps few.
    """
    work = job_folder(spark, "ingest_text_lines")
    table = f"{work}/landed"
    run_until_done(start_landing(read_table_stream(spark, folder, "text_lines"), table, SeenIds(f"{work}/seen"), f"{work}/checkpoint"))
    return spark.read.parquet(table).select("line_id", "feed", "arrival_ts", "line")
