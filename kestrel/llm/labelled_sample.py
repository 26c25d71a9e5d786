"""A bounded sample of labelled texts on which a classifier is fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(df: DataFrame, labels: DataFrame, size: int, id_column: str = "doc_id",
                    label: str = "quality", seed: int = 11) -> DataFrame:
    """At most ``size`` rows of ``df`` that have a label of 0 or 1, in column ``label``.

    The rows whose hashed id is smallest are taken, so the sample is the same
    in every run. Only the labels are ordered; ``df`` is read once and joined
    with the chosen ids, of which there are at most ``size``.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(id_column).isNotNull())
              .groupBy(id_column).agg(F.max(label).alias(label))
              .orderBy(F.xxhash64(F.col(id_column), F.lit(seed)), id_column).limit(size))
    rest = df.drop(*[name for name in df.columns if name.lower() == label.lower()])
    return rest.join(F.broadcast(chosen), id_column)
