"""Jobs over growing files: complete lines, resume offsets, and merges of
tailed files with the line feed and the broker topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.tokens import explode_tokens
from kestrel.operators.routing import union_all
from kestrel.plans.broker import topic_lines
from kestrel.plans.words import distinct_lines, word_totals
from kestrel.sources.files import complete_lines, file_offsets
from kestrel.sources.tables import read_table

POISON_PREFIX = "error"


def tail_growing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete line of every file: file_name, byte_offset, line."""
    return complete_lines(read_table(spark, folder, "file_appends"))


def tail_file_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, the committed byte offset a resumed tail starts from and the pending bytes."""
    return file_offsets(read_table(spark, folder, "file_appends"))


def socket_lines_split(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Distinct non-null feed lines, split into (kept, poison): poison lines start with 'error'."""
    lines = distinct_lines(spark, folder).filter(F.col("line").isNotNull())
    poison = F.col("line").startswith(POISON_PREFIX)
    return lines.filter(~poison), lines.filter(poison)


def merged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Tailed file lines tagged with their file, merged with the feed's lines, in one batch.

    Feed lines starting with 'error' are poison: they are left out here and
    reported by :func:`socket_lines_split`, and the job goes on.
    """
    files = tail_growing_files(spark, folder).select(
        F.lit("file").alias("origin"), F.concat("file_name", F.lit(" => "), "line").alias("text"))
    kept, _ = socket_lines_split(spark, folder)
    return union_all(files, kept.select(F.lit("socket").alias("origin"), F.col("line").alias("text")))


def union_sources_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word totals over the line feed, the broker word topic and tailed files."""
    feed = distinct_lines(spark, folder).select("line")
    wire = topic_lines(spark, folder).select("line")
    files = tail_growing_files(spark, folder).select("line")
    lines = union_all(feed, wire, files)
    return word_totals(explode_tokens(lines, keep=()))
