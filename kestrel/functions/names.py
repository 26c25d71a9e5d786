"""Names for columns that a job adds for a while."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(name: str, *frames: DataFrame) -> str:
    """``name``, with underscores before it until no column of ``frames`` is called so."""
    taken = {column.lower() for frame in frames for column in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
