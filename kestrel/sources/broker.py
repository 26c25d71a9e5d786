"""Broker records: reading a topic and decoding values to text lines.

Records carry the broker's own columns (topic, partition, offset, key,
value, timestamp). A value is kept when it is present and valid UTF-8;
null values (tombstones) and undecodable bytes are set aside. Offsets are
tracked by the streaming query's own checkpoint, not by a consumer group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.dedup import one_per_delivery

RECORD_ID = ["partition_id", "msg_offset"]


def decoded_value(value: str = "msg_value"):
    """The value as text when it is valid UTF-8, else null."""
    text = F.col(value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def decode_records(records: DataFrame, topic: str = "wordfeed", dedup: bool = True
                   ) -> tuple[DataFrame, DataFrame]:
    """Split a topic's records into decoded lines and set-aside records.

    Returns ``(lines, rejects)``: lines has partition_id, msg_offset, msg_ts
    and line; rejects has partition_id, msg_offset, msg_value and reason. Replayed
    copies of a record count once when ``dedup`` is on.
    """
    # Keep only what the lines need before copies are dropped: less to shuffle.
    mine = records.filter(F.col("topic") == F.lit(topic)).select(*RECORD_ID, "msg_ts", "msg_value")
    if dedup:
        mine = one_per_delivery(mine, RECORD_ID)
    line = decoded_value()
    tagged = mine.withColumn("line", line)
    lines = tagged.filter(F.col("line").isNotNull()).select(*RECORD_ID, "msg_ts", "line")
    rejects = tagged.filter(F.col("line").isNull()).select(
        *RECORD_ID, "msg_value", F.when(F.col("msg_value").isNull(), F.lit("null value"))
        .otherwise(F.lit("not valid UTF-8")).alias("reason"))
    return lines, rejects


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, group_id_prefix: str,
                 extra_options: dict[str, str] | None = None) -> DataFrame:
    """A topic read from its earliest offsets, renamed to the record columns.

    Needs the Spark Kafka connector on the classpath. Progress lives in the
    query's checkpoint; the group id prefix only labels the consumers.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("groupIdPrefix", group_id_prefix)
              .option("failOnDataLoss", "true"))
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("topic"), F.col("partition").alias("partition_id"), F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
        F.col("timestamp").alias("msg_ts"), F.col("timestampType").alias("ts_type"))
