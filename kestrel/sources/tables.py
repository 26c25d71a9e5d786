"""Typed readers for the raw feed tables.

Each feed is a Parquet table in a folder. Readers apply the feed's schema
explicitly, so that a batch job and its streaming twin see the same types,
and so that Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE_FEED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

TEXT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

WIRE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("ts_type", T.IntegerType()),
])

FILE_APPENDS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("append_no", T.IntegerType()),
    T.StructField("appended_at", T.TimestampType()),
    T.StructField("chunk", T.BinaryType()),
])

COUNT_STORE_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("counts", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
])

SCHEMAS = {
    "text_lines": TEXT_LINES_SCHEMA,
    "tick_lines": LINE_FEED_SCHEMA,
    "stamped_lines": LINE_FEED_SCHEMA,
    "number_lines": LINE_FEED_SCHEMA,
    "order_lines": LINE_FEED_SCHEMA,
    "wire_messages": WIRE_SCHEMA,
    "file_appends": FILE_APPENDS_SCHEMA,
    "count_store": COUNT_STORE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` as a stream, be it one Parquet file or a folder of them.

    New files that land in the table's folder, or beside it as
    ``name*.parquet``, are picked up by later micro-batches; the schema is
    fixed up front.
    """
    return read_feed_stream(spark, table_path(folder, f"{name}*"), name, max_files_per_trigger)


def read_feed_stream(spark: SparkSession, path: str, name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files of feed ``name`` under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
