"""Incremental word totals that stop and resume, kept in an upsert table.

Per micro-batch: redeliveries are dropped by a stateful de-duplication on
line_id; lines are tokenized; a stateful aggregate updates each word's
total, and update mode hands only the words that changed to
``foreachBatch``, which upserts them by word. The totals are absolute, so a
replayed batch writes the same values again and changes nothing. The
checkpoint holds input progress, the seen line_ids and the per-word totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.tokens import explode_tokens
from kestrel.sinks.upsert_table import UpsertTable


def word_totals_stream(lines: DataFrame) -> DataFrame:
    """Streaming totals (word, count) of a stream of (line_id, line)."""
    deduped = lines.select("line_id", "line").dropDuplicates(["line_id"])
    tokens = explode_tokens(deduped, keep=())
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def start_word_totals(lines: DataFrame, totals_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the totals job over a stream of (line_id, line)."""
    table = UpsertTable(totals_path, ["word"])
    counts = word_totals_stream(lines)
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: table.upsert(batch, batch_id))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_word_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """Current totals table: word, count."""
    return UpsertTable(totals_path, ["word"]).read(spark)
