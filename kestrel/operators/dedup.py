"""Dropping redelivered copies.

Feeds may deliver a record twice; a copy repeats its identifier and all
values. Keeping one row per identifier is a shuffle on the identifier,
which spreads evenly because identifiers are (nearly) unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def one_per_delivery(df: DataFrame, ids: list[str] | str = "line_id", exact_copies: bool = True) -> DataFrame:
    """Keep one row per delivery identifier.

    When copies repeat every value (``exact_copies``), the rows are made
    distinct on all columns: a hash aggregate with no aggregate buffer that
    also drops copies map-side before the shuffle. Otherwise the first row
    per identifier is kept, which plans as a sort-based aggregate.
    """
    cols = [ids] if isinstance(ids, str) else list(ids)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"delivery id columns {missing} not in {df.columns}")
    return df.distinct() if exact_copies else df.dropDuplicates(cols)
