"""Jobs that write the line feed to sinks and read the result back:
running comma-token counts as CSV, upper-cased lines in hourly rolling
files, and per-partition writers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.tokens import explode_tokens
from kestrel.operators.dedup import one_per_delivery
from kestrel.operators.scan import choose_buckets, keyed_scan, running_count
from kestrel.plans.lines import non_null_lines
from kestrel.session import job_folder
from kestrel.sinks.files import hour_bucket, read_bucketed_text, read_csv, start_rolling_text, write_csv_new
from kestrel.sinks.writers import PrefixedLineWriter, write_partitions
from kestrel.sources.tables import read_table, read_table_stream
from kestrel.streaming.runner import state_partitions

# Every (comma token, running count) pair the CSV holds: 1 .. total per token.
WRITE_RUNNING_COUNTS_CSV_SQL = """
WITH lines AS (SELECT DISTINCT line_id, line FROM text_lines WHERE line IS NOT NULL),
arr AS (SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(line, ','), ',') END AS toks FROM lines),
t AS (SELECT toks[i] AS word, count(*) AS total FROM arr, range(1, len(toks) + 1) AS r(i) GROUP BY 1)
SELECT word, c::BIGINT AS count FROM t, range(1, total + 1) AS s(c)
"""

ROLLING_UPPER_CASE_FILES_SQL = """
SELECT strftime(arrival_ts AT TIME ZONE 'UTC', '%Y-%m-%d--%H') AS bucket, upper(line) AS line
FROM (SELECT DISTINCT line_id, arrival_ts, line FROM text_lines WHERE line IS NOT NULL)
"""


def running_comma_token_counts(raw: DataFrame, width: int) -> DataFrame:
    """Per comma token occurrence in line_id order: word and its count so far."""
    lines = one_per_delivery(raw.select("line_id", "line").filter(F.col("line").isNotNull()))
    tokens = explode_tokens(lines, delimiter=",")
    return keyed_scan(tokens, ["word"], ["line_id", "pos"], [running_count("count")], width, dedup=False)


def write_running_counts_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write every running count update of comma tokens as CSV to a new folder; read it back."""
    raw = read_table(spark, folder, "text_lines")
    counts = running_comma_token_counts(raw, choose_buckets(raw, "line_id")).select("word", "count")
    target = target or f"{job_folder(spark, 'running_counts_csv')}/out"
    write_csv_new(counts, target)
    return read_csv(spark, target, "word string, count long")


def rolling_upper_case_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream upper-cased lines into hourly bucket folders of rolling text files; read them back."""
    work = job_folder(spark, "rolling_upper_case_files")
    target = target or f"{work}/out"
    stream = read_table_stream(spark, folder, "text_lines").dropDuplicates(["line_id"])
    lines = stream.filter(F.col("line").isNotNull()).select(
        F.upper("line").alias("value"),
        hour_bucket("arrival_ts", spark.conf.get("spark.sql.session.timeZone")).alias("bucket"))
    with state_partitions(spark):
        query = start_rolling_text(lines, target, f"{work}/checkpoint", available_now=True)
    query.awaitTermination()
    return read_bucketed_text(spark, target)


def partition_writer_sink(spark: SparkSession, folder: str, writers: int = 4,
                          target: str | None = None) -> DataFrame:
    """Hand each distinct non-null line once to one of ``writers`` partition writers."""
    target = target or f"{job_folder(spark, 'partition_writer_sink')}/out"
    local = target[len("file:"):] if target.startswith("file:") else target
    lines = non_null_lines(spark, folder).select("line")
    write_partitions(lines, lambda: PrefixedLineWriter(local), writers)
    return spark.read.schema("writer_index int, text string").json(os.path.join(target, "part-*.jsonl"))
