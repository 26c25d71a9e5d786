"""Keyed running aggregates with two output modes.

``emit="each"`` gives one output row per input row, like a keyed stream that
updates and emits on every record. ``emit="final"`` gives one row per key
with the aggregate over all its rows, which is far cheaper and is what an
upsert sink needs. Both take an explicit ``order``, unique within a key,
because a DataFrame has no arrival order of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.scan import Running, choose_buckets, keyed_scan


def running_aggregate(df: DataFrame, keys: list[str], order: list[str], aggs: list[Running],
                      emit: str = "each", width: int | None = None) -> DataFrame:
    """Apply ``aggs`` per key in ``order``; see the module doc for ``emit``."""
    if emit == "final":
        return final_aggregate(df, keys, aggs)
    if emit != "each":
        raise ValueError(f"emit must be 'each' or 'final', not {emit!r}")
    if width is None:
        width = choose_buckets(df, order[0])
    return keyed_scan(df, keys, order, aggs, width, null_keys=True)


def final_aggregate(df: DataFrame, keys: list[str], aggs: list[Running]) -> DataFrame:
    """One row per key holding each aggregate over all of the key's rows.

    Plans as a partial aggregate before the shuffle, so hot keys are
    combined map-side.
    """
    grouped = df.groupBy(*keys).agg(*[a.bucket().alias(f"_s_{a.name}") for a in aggs])
    return grouped.select(*keys, *[a.combine(F.lit(None), F.col(f"_s_{a.name}")).alias(a.name)
                                   for a in aggs])
