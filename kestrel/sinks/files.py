"""File sinks: CSV of running counts, rolling text files in hourly buckets.

CSV keeps leading and trailing spaces inside fields (Spark's writer trims
them by default) and quotes where needed; the target folder must not exist.
Streaming text output closes its files at every micro-batch, so the trigger
interval stands for the roll-over age and ``maxRecordsPerFile`` for size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

#: ``nullValue`` holds commas, so no token cut at commas can equal it.
CSV_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "nullValue": ",null,",
    "escape": '"',
}

# Folder name of an hourly bucket: the UTC hour of arrival.
HOUR_BUCKET_FORMAT = "yyyy-MM-dd--HH"


def write_csv_new(df: DataFrame, path: str) -> None:
    """Write ``df`` as header-less CSV into ``path``, failing if it exists."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def write_text_new(df: DataFrame, path: str, column: str = "value") -> None:
    """Write one text line per row of ``column`` into ``path``, failing if it exists."""
    df.select(F.col(column).cast("string").alias("value")).write.mode("errorifexists").text(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back what :func:`write_csv_new` wrote, line breaks inside fields included."""
    return spark.read.options(**CSV_OPTIONS, multiLine="true").schema(schema).csv(path)


def hour_bucket(ts: str = "arrival_ts", session_time_zone: str = "UTC"):
    """Bucket name of the UTC hour of ``ts``, whatever the session time zone."""
    utc_wall_clock = F.convert_timezone(F.lit(session_time_zone), F.lit("UTC"), F.col(ts).cast("timestamp_ntz"))
    return F.date_format(utc_wall_clock, HOUR_BUCKET_FORMAT)


def start_rolling_text(stream: DataFrame, path: str, checkpoint: str, bucket: str = "bucket",
                       max_records_per_file: int = 1_000_000, roll_interval: str | None = "30 seconds",
                       available_now: bool = False) -> StreamingQuery:
    """Write a stream of (``value``, ``bucket``) as text files in bucket folders."""
    writer = (stream.select("value", bucket).writeStream.format("text").partitionBy(bucket)
              .option("path", path).option("checkpointLocation", checkpoint)
              .option("maxRecordsPerFile", str(max_records_per_file)).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif roll_interval:
        writer = writer.trigger(processingTime=roll_interval)
    return writer.start()


def read_bucketed_text(spark: SparkSession, path: str, bucket: str = "bucket") -> DataFrame:
    """Read back bucketed text output: bucket and line."""
    df = spark.read.schema(f"value string, {bucket} string").text(path)
    return df.select(F.col(bucket), F.col("value").alias("line"))


def start_csv_stream(stream: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append a stream (such as every running count update) to header-less CSV files."""
    writer = (stream.writeStream.format("csv").options(**CSV_OPTIONS).outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
