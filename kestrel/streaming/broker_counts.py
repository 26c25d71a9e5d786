"""Word totals from a broker topic, upserted into a table, a database or a hash.

The records stream (a topic read from its earliest offsets) is de-duplicated
by (partition, offset), decoded, tokenized and counted per word in update
mode. Every micro-batch hands the changed words' absolute totals to a sink
function: at most one row per word, so a replayed batch rewrites the same
values. Progress and totals live in the query checkpoint, not in the
broker's consumer group.

Run as a job::

    python -m kestrel.streaming.broker_counts --checkpoint s3://.../ckpt \\
        --group wc --topic wordfeed --bootstrap-servers host:9092 \\
        --sink table --target s3://.../t_wordcount
"""

from __future__ import annotations

import argparse
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.tokens import explode_tokens
from kestrel.session import job_folder
from kestrel.sinks.upsert_table import UpsertTable
from kestrel.sinks.writers import jdbc_upsert, redis_client_factory, write_hash
from kestrel.sources.broker import RECORD_ID, decode_records, kafka_stream
from kestrel.sources.tables import read_table, read_table_stream
from kestrel.streaming.runner import run_with_restarts, state_partitions

BatchSink = Callable[[DataFrame, int], None]


def broker_totals_stream(records: DataFrame, topic: str) -> DataFrame:
    """Streaming (word, counts) totals of a topic's decoded values."""
    lines, _ = decode_records(records.dropDuplicates(["topic", *RECORD_ID]), topic, dedup=False)
    tokens = explode_tokens(lines, keep=())
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("counts"))


def table_sink(path: str) -> BatchSink:
    table = UpsertTable(path, ["word"])
    return lambda batch, batch_id: table.upsert(batch.select("word", "counts"), batch_id)


def jdbc_sink(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> BatchSink:
    return lambda batch, batch_id: jdbc_upsert(spark, batch, url, table, "word", "counts", properties, batch_id)


def hash_sink(make_client, hash_key: str = "wc") -> BatchSink:
    return lambda batch, batch_id: write_hash(batch, hash_key, "word", "counts", make_client, batch_id=batch_id)


def start_broker_word_count(records: DataFrame, topic: str, checkpoint: str, sink: BatchSink,
                            trigger_interval: str | None = "30 seconds",
                            available_now: bool = False) -> StreamingQuery:
    """Start (or resume) the totals job; ``sink`` receives each batch of changes."""
    writer = (broker_totals_stream(records, topic).writeStream.outputMode("update")
              .foreachBatch(sink).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_interval:
        writer = writer.trigger(processingTime=trigger_interval)
    return writer.start()


def broker_word_count_db_upsert(spark: SparkSession, folder: str, topic: str = "wordfeed") -> DataFrame:
    """The word-count table after a run of the job over the captured records, started from the stored counts."""
    work = job_folder(spark, "broker_word_count_db_upsert")
    table = UpsertTable(f"{work}/table", ["word"])
    table.seed(read_table(spark, folder, "count_store").select("word", "counts"))
    with state_partitions(spark):
        query = start_broker_word_count(read_table_stream(spark, folder, "wire_messages"), topic, f"{work}/checkpoint",
                                        table_sink(table.path), available_now=True)
    query.awaitTermination()
    return table.read(spark)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--group", required=True, help="consumer group id prefix")
    parser.add_argument("--topic", required=True)
    parser.add_argument("--bootstrap-servers", required=True)
    parser.add_argument("--sink", choices=["table", "jdbc", "redis"], default="table")
    parser.add_argument("--target", help="table folder, JDBC table name or Redis host")
    parser.add_argument("--jdbc-url")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password")
    parser.add_argument("--redis-port", type=int, default=6379)
    parser.add_argument("--redis-password")
    parser.add_argument("--max-restarts", type=int, default=10)
    parser.add_argument("--restart-delay", type=float, default=30.0)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("broker-word-count").getOrCreate()
    if args.sink == "table":
        sink = table_sink(args.target)
    elif args.sink == "jdbc":
        sink = jdbc_sink(spark, args.jdbc_url, args.target,
                         {"user": args.jdbc_user or "", "password": args.jdbc_password or ""})
    else:
        sink = hash_sink(redis_client_factory(args.target, args.redis_port, args.redis_password))

    def start() -> StreamingQuery:
        records = kafka_stream(spark, args.bootstrap_servers, args.topic, args.group)
        return start_broker_word_count(records, args.topic, args.checkpoint, sink)

    run_with_restarts(start, args.max_restarts, args.restart_delay)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
