"""Broker jobs: decoding a topic, auditing offsets, merging feeds, and word
totals written over a stored count table or into a key-value hash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.tokens import explode_tokens
from kestrel.operators.routing import union_all
from kestrel.operators.scan import choose_buckets, keyed_scan, running_min, running_sum
from kestrel.plans.words import distinct_lines, word_totals
from kestrel.session import job_folder
from kestrel.sinks.upsert_table import UpsertTable
from kestrel.sources.broker import decode_records, decoded_value
from kestrel.sources.tables import read_table

DEFAULT_TOPIC = "wordfeed"
KV_HASH = "wc"

DECODE_WIRE_MESSAGES_SQL = """
SELECT DISTINCT partition_id, msg_offset, msg_ts, decode(msg_value) AS line
FROM wire_messages
WHERE topic = 'wordfeed' AND msg_value IS NOT NULL AND try(decode(msg_value)) IS NOT NULL
"""

WIRE_OFFSET_RANGES_SQL = """
WITH r AS (
  SELECT topic, partition_id, msg_offset, count(*) AS copies,
         bool_or(msg_value IS NULL) AS is_null,
         bool_or(msg_value IS NOT NULL AND try(decode(msg_value)) IS NULL) AS is_bad
  FROM wire_messages GROUP BY 1, 2, 3)
SELECT topic, partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*)::BIGINT AS records, (sum(copies) - count(*))::BIGINT AS replays,
       (max(msg_offset) - min(msg_offset) + 1 - count(*))::BIGINT AS missing,
       count(*) FILTER (WHERE is_null)::BIGINT AS null_values,
       count(*) FILTER (WHERE is_bad)::BIGINT AS bad_values
FROM r GROUP BY 1, 2
"""

UNION_ALL_FEEDS_SQL = f"""
SELECT 'text_lines' AS origin, line FROM (SELECT DISTINCT line_id, line FROM text_lines WHERE line IS NOT NULL)
UNION ALL
SELECT 'wire_messages' AS origin, line FROM ({DECODE_WIRE_MESSAGES_SQL})
"""

# Word totals of the topic's decoded values.
_TOPIC_TOTALS_SQL = f"""
WITH arr AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM ({DECODE_WIRE_MESSAGES_SQL}))
SELECT toks[i] AS word, count(*)::BIGINT AS counts FROM arr, range(1, len(toks) + 1) AS r(i) GROUP BY 1
"""

BROKER_WORD_COUNT_DB_UPSERT_SQL = f"""
WITH t AS ({_TOPIC_TOTALS_SQL})
SELECT word, counts FROM t
UNION ALL
SELECT word, counts FROM count_store WHERE word NOT IN (SELECT word FROM t)
"""

BROKER_WORD_COUNT_KV_UPSERT_SQL = f"""
SELECT 'wc' AS hash_key, word AS field, CAST(counts AS VARCHAR) AS value FROM ({_TOPIC_TOTALS_SQL})
"""

BROKER_TOPIC_LAG_SQL = """
WITH r AS (SELECT DISTINCT topic, partition_id, msg_offset FROM wire_messages)
SELECT b.batch_id, b.topic, b.partition_id, any_value(b.planned_at) AS planned_at, count(r.msg_offset)::BIGINT AS records_behind,
       any_value(b.latest_offset - b.last_offset)::BIGINT AS offsets_behind
FROM consumer_batches b LEFT JOIN r ON r.topic = b.topic AND r.partition_id = b.partition_id
  AND r.msg_offset > b.last_offset AND r.msg_offset <= b.latest_offset
GROUP BY b.batch_id, b.topic, b.partition_id
"""

WORD_COUNT_TABLE_HISTORY_SQL = f"""
WITH r AS (
  SELECT line, (SELECT min(batch_id) FROM consumer_batches b
                WHERE b.topic = 'wordfeed' AND b.partition_id = m.partition_id AND b.last_offset >= m.msg_offset) AS batch_id
  FROM ({DECODE_WIRE_MESSAGES_SQL}) m),
arr AS (
  SELECT batch_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                        ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM r WHERE batch_id IS NOT NULL),
a AS (SELECT batch_id, toks[i] AS word, count(*)::BIGINT AS added FROM arr, range(1, len(toks) + 1) AS t(i) GROUP BY 1, 2)
SELECT batch_id, word, added, (sum(added) OVER (PARTITION BY word ORDER BY batch_id))::BIGINT AS counts FROM a
"""


def topic_lines(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    lines, _ = decode_records(read_table(spark, folder, "wire_messages"), topic)
    return lines


def decode_wire_messages(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Decoded text lines of one topic, one per distinct record, landed beside a table of rejects."""
    lines, rejects = decode_records(read_table(spark, folder, "wire_messages"), topic)
    target = job_folder(spark, "decode_wire_messages")
    lines.write.parquet(f"{target}/lines")
    rejects.write.parquet(f"{target}/rejects")
    return spark.read.parquet(f"{target}/lines")


def wire_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and partition: offset range, records, replays, gaps, null and bad values.

    Flags are computed before the shuffle, so only ids and two booleans move;
    records are made distinct first, then summarized per partition.
    """
    raw = read_table(spark, folder, "wire_messages")
    flagged = raw.select("topic", "partition_id", "msg_offset",
                         F.col("msg_value").isNull().alias("is_null"),
                         (F.col("msg_value").isNotNull() & decoded_value().isNull()).alias("is_bad"))
    records = flagged.groupBy("topic", "partition_id", "msg_offset").agg(
        F.count(F.lit(1)).alias("copies"), F.max("is_null").alias("is_null"), F.max("is_bad").alias("is_bad"))
    g = records.groupBy("topic", "partition_id").agg(
        F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"), F.sum("copies").alias("rows"),
        F.count(F.when(F.col("is_null"), 1)).alias("null_values"),
        F.count(F.when(F.col("is_bad"), 1)).alias("bad_values"))
    return g.select("topic", "partition_id", "first_offset", "last_offset", "records",
                    (F.col("rows") - F.col("records")).alias("replays"),
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
                    "null_values", "bad_values")


def union_all_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the line feed and of the broker word topic, duplicates kept."""
    text = distinct_lines(spark, folder).filter(F.col("line").isNotNull()) \
        .select(F.lit("text_lines").alias("origin"), "line")
    wire = topic_lines(spark, folder).select(F.lit("wire_messages").alias("origin"), "line")
    return union_all(text, wire)


def topic_word_totals(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Word totals (word, counts) over the topic's decoded values."""
    tokens = explode_tokens(topic_lines(spark, folder, topic), keep=("partition_id", "msg_offset"))
    return word_totals(tokens).withColumnRenamed("count", "counts")


def replace_counts(store: DataFrame, totals: DataFrame) -> DataFrame:
    """Upsert ``totals`` (word, counts) over ``store``: new counts replace stored
    ones; words absent from ``totals`` keep their stored row."""
    kept = store.select("word", "counts").join(totals.select("word"), "word", "left_anti")
    return totals.select("word", "counts").unionByName(kept)


def broker_word_count_db_upsert(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The word-count table after upserting the topic's totals over the stored counts."""
    return replace_counts(read_table(spark, folder, "count_store"), topic_word_totals(spark, folder, topic))


def broker_word_count_kv_upsert(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Final contents of hash ``wc``: one field per word, its total as text."""
    totals = topic_word_totals(spark, folder, topic)
    return totals.select(F.lit(KV_HASH).alias("hash_key"), F.col("word").alias("field"),
                         F.col("counts").cast("string").alias("value"))


def counted_between(bounds: DataFrame, points: DataFrame, keys: list[str], at: str, low: str, high: str, name: str) -> DataFrame:
    """``bounds`` with ``name``: how many ``points`` of the same ``keys`` lie above ``low`` and up to ``high``.

    Points and both bounds are put in one order and counted in a single sweep,
    so no bound is paired with the points between. Each bound row is one of a
    kind; ``at`` must be integral, and each point counts.
    """
    bound = bounds.select(F.struct(*bounds.columns).alias("bound"), *keys, F.explode(F.array(
        F.struct(F.col(low).alias(at), F.lit(-1).alias("sign")), F.struct(F.col(high).alias(at), F.lit(1).alias("sign")))).alias("end"))
    both = (points.select(*keys, F.col(at).cast("long").alias(at), F.lit(0).alias("sign"), F.lit(1).alias("point"))
            .unionByName(bound.select(*keys, "bound", F.col(f"end.{at}").cast("long").alias(at), "end.sign", F.lit(0).alias("point")),
                         allowMissingColumns=True)
            .withColumn("is_bound", F.col("sign") != 0))
    swept = keyed_scan(both, keys, [at, "is_bound"], [running_sum("point", "points")], choose_buckets(both, at), dedup=False)
    # Points have no bound and fall out with the null group, after map-side sums.
    counted = swept.groupBy("bound").agg(F.sum(F.col("sign") * F.col("points")).alias(name))
    return counted.where("bound is not null").select("bound.*", F.greatest(F.col(name), F.lit(0)).cast("long").alias(name))


def broker_topic_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch, topic and partition: captured records and offsets between the consumer and the newest record."""
    log = read_table(spark, folder, "consumer_batches").select(
        "batch_id", "topic", "partition_id", "planned_at", "last_offset", "latest_offset")
    records = read_table(spark, folder, "wire_messages").select(
        "topic", F.col("partition_id").cast("long").alias("partition_id"), "msg_offset").distinct()
    return counted_between(log, records, ["topic", "partition_id"], "msg_offset", "last_offset", "latest_offset", "records_behind").select(
        "batch_id", "topic", "partition_id", "planned_at", "records_behind", (F.col("latest_offset") - F.col("last_offset")).alias("offsets_behind"))


def read_in_batches(lines: DataFrame, log: DataFrame) -> DataFrame:
    """``lines`` (partition_id, msg_offset, line) with the batch that read each one: the first to reach its offset.

    Both are put in one order from the last offset down, so a line takes the
    smallest batch at or above it. Lines that no batch reached are left out.
    """
    both = (log.select(F.col("partition_id").cast("long").alias("partition_id"), (-F.col("last_offset")).alias("down"), F.col("batch_id").alias("reached"))
            .unionByName(lines.select(F.col("partition_id").cast("long").alias("partition_id"), (-F.col("msg_offset")).alias("down"),
                                      F.struct("msg_offset", "line").alias("read")), allowMissingColumns=True)
            .withColumn("is_line", F.col("read").isNotNull()))
    swept = keyed_scan(both, ["partition_id"], ["down", "is_line"], [running_min("reached", "batch_id")], choose_buckets(both, "down"), dedup=False)
    return swept.where("read is not null and batch_id is not null").select("batch_id", "partition_id", "read.msg_offset", "read.line")


def word_count_table_history(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """What each consumer micro-batch added to the word-count table, and the totals it left.

    The changes are stored by batch, so ``UpsertTable.read`` gives the table as it stood after any of them.
    """
    log = read_table(spark, folder, "consumer_batches").where(F.col("topic") == topic)
    tokens = explode_tokens(read_in_batches(topic_lines(spark, folder, topic), log), keep=("batch_id",))
    added = tokens.groupBy("batch_id", "word").agg(F.count("*").alias("added"))
    totals = keyed_scan(added, ["word"], ["batch_id"], [running_sum("added", "counts")], choose_buckets(log, "batch_id"), dedup=False)
    table = UpsertTable(f"{job_folder(spark, 'word_count_table_history')}/totals", ["word"])
    table.upsert_batches(totals)
    return table.read_batches(spark).select("batch_id", "word", "added", "counts")
