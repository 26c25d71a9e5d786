"""Whole-line running counts kept as keyed state, with poison lines.

``line_state_count`` is what the recoverable job produces: because counts
are restored from the checkpoint after each failure, the result equals a run
with poison lines removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.dedup import one_per_delivery
from kestrel.operators.scan import choose_buckets, keyed_scan, running_count
from kestrel.sources.tables import read_table

DEFAULT_POISON = "error"

LINE_STATE_COUNT_SQL = """
SELECT line_id, line,
       count(*) OVER (PARTITION BY line ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS count
FROM (SELECT DISTINCT line_id, line FROM text_lines WHERE line IS NOT NULL AND line <> 'error')
"""


def _lines(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    raw = read_table(spark, folder, "text_lines")
    lines = one_per_delivery(raw.select("line_id", "line").filter(F.col("line").isNotNull()))
    return lines, choose_buckets(raw, "line_id")


def line_state_count(spark: SparkSession, folder: str, poison: str = DEFAULT_POISON) -> DataFrame:
    """Per non-poison line: line_id, line and the count of that line text so far."""
    lines, width = _lines(spark, folder)
    kept = lines.filter(F.col("line") != F.lit(poison))
    out = keyed_scan(kept, ["line"], ["line_id"], [running_count("count")], width, dedup=False)
    return out.select("line_id", "line", "count")
