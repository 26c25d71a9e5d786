"""Merging and routing streams: union, co-map and tag-based split.

All three keep rows where they are: no shuffle, and the same code runs on
batch and streaming DataFrames.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(*frames: DataFrame) -> DataFrame:
    """Append frames with identical column names and types; duplicates stay."""
    first = frames[0]
    for other in frames[1:]:
        if [(f.name, f.dataType) for f in first.schema.fields] != \
                [(f.name, f.dataType) for f in other.schema.fields]:
            raise ValueError(f"union needs equal schemas: {first.schema.simpleString()} "
                             f"vs {other.schema.simpleString()}")
    return reduce(lambda a, b: a.unionByName(b), frames)


def connect_map(left: DataFrame, left_fn: Callable[[DataFrame], DataFrame],
                right: DataFrame, right_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Map two differently typed inputs, one function per side, into one type.

    Each function projects its side to the shared output columns; no state
    is shared between the sides.
    """
    return union_all(left_fn(left), right_fn(right))


def tag_rows(df: DataFrame, rules: dict[str, Column], column: str = "tags") -> DataFrame:
    """Add ``column``: the array of rule names whose condition holds."""
    tags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))
    return df.withColumn(column, tags)


def select_tags(df: DataFrame, selected: list[str], column: str = "tags") -> DataFrame:
    """Rows carrying any selected tag, each once however many tags match."""
    wanted = F.array(*[F.lit(t) for t in selected])
    return df.filter(F.arrays_overlap(F.col(column), wanted))
