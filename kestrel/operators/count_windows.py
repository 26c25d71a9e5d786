"""Tumbling count windows: every ``size`` consecutive rows of a key.

Rows are numbered in order per key (or over the whole input) with the
bucketed scan, so no key or global order lands in a single task. A window
fires only when full; a key's incomplete last window gives no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.scan import keyed_scan, running_count


def count_windows(df: DataFrame, keys: list[str], order: str, size: int, width: int,
                  measures: dict[str, Column], dedup: bool = True) -> DataFrame:
    """One row per full window: keys, ``window_index``, measures, first/last order value."""
    numbered = keyed_scan(df, keys, [order], [running_count("_cw_n")], width, dedup=dedup)
    numbered = numbered.withColumn("window_index", F.expr(f"(_cw_n - 1) div {int(size)}"))
    g = numbered.groupBy(*keys, "window_index").agg(
        F.count(F.lit(1)).alias("_cw_rows"), *[m.alias(name) for name, m in measures.items()],
        F.min(order).alias(f"first_{order}"), F.max(order).alias(f"last_{order}"))
    return g.filter(F.col("_cw_rows") == size).drop("_cw_rows")
