"""Streaming running counts: per word occurrence, and per whole line with
poison-line recovery."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.tokens import explode_tokens
from kestrel.session import local_path
from kestrel.streaming.keyed_state import running_count_stream
from kestrel.streaming.runner import run_with_restarts


def running_word_count_stream(lines: DataFrame) -> DataFrame:
    """Per word occurrence of a (line_id, line) stream: line_id, pos, word, count."""
    deduped = lines.select("line_id", "line").dropDuplicates(["line_id"])
    tokens = explode_tokens(deduped)
    return running_count_stream(tokens, "word", ["line_id", "pos"]).select("line_id", "pos", "word", "count")


def start_running_word_count(lines: DataFrame, path: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Append every running word count update to a Parquet table at ``path``."""
    writer = (running_word_count_stream(lines).writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_line_state_count(make_lines: Callable[[], DataFrame], path: str, checkpoint: str,
                         poison: str = "error", max_restarts: int = 3, delay_seconds: float = 5.0,
                         available_now: bool = True) -> int:
    """Count each whole line in keyed state, failing on ``poison`` and restarting.

    ``make_lines`` builds the (line_id, line) stream; it is called again on
    each restart. Returns the number of restarts used.
    """
    markers = local_path(f"{checkpoint}/poison")

    def start() -> StreamingQuery:
        lines = make_lines().select("line_id", "line").dropDuplicates(["line_id"]) \
            .filter(F.col("line").isNotNull())
        counted = running_count_stream(lines, "line", ["line_id"], poison=poison, marker_dir=markers)
        writer = (counted.writeStream.format("parquet").outputMode("append")
                  .option("path", path).option("checkpointLocation", f"{checkpoint}/query"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    return run_with_restarts(start, max_restarts, delay_seconds)
