"""Running reduce with a user's Python function, for logic Column
expressions cannot state.

The function must be associative: a NumPy ufunc such as ``numpy.add`` or
``numpy.maximum`` runs vectorized (``accumulate``); a plain function of two
scalars, such as ``lambda a, b: a + b``, is applied element by element. Rows are cut into (key, bucket)
groups by a range of the order column, so a hot key is spread over many
tasks; each group is scanned with ``fn`` in pandas (Arrow-batched), each
group's total is chained over earlier buckets of its key in a second small
pass, and the chained prefix is applied to the group's rows.
"""

from __future__ import annotations

from typing import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.scan import BUCKET, bucket_of


def _scan(values: np.ndarray, fn: Callable) -> np.ndarray:
    if isinstance(fn, np.ufunc) and len(values):
        return fn.accumulate(values)
    out = np.empty(len(values), dtype=values.dtype)
    acc = None
    for i, v in enumerate(values):
        acc = v if acc is None else fn(acc, v)
        out[i] = acc
    return out


def running_reduce(df: DataFrame, keys: list[str], order: list[str], value: str, fn: Callable,
                   name: str, width: int) -> DataFrame:
    """Add ``name``: ``fn`` folded over the key's values up to this row, in ``order``.

    The first row of a key is its own seed, as in a pairwise reduce. Exact
    copies (same key and order values) count once.
    """
    vtype = df.schema[value].dataType
    data = df.withColumn(BUCKET, bucket_of(order[0], width))
    part = [*keys, BUCKET]
    cols = data.columns
    local_schema = T.StructType(data.schema.fields + [T.StructField("_local", vtype)])

    def local_scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable").drop_duplicates(subset=order)
        return pdf.assign(_local=_scan(pdf[value].to_numpy(), fn))

    local = data.groupBy(*part).applyInPandas(local_scan, local_schema)
    totals = local.groupBy(*part).agg(F.max_by("_local", F.struct(*order)).alias("_total"))
    before = [T.StructField("_prefix", vtype), T.StructField("_has_prefix", T.BooleanType())]
    prefix_schema = T.StructType([data.schema[k] for k in part] + before)

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(BUCKET)
        running = _scan(pdf["_total"].to_numpy(), fn)
        # The first bucket has no prefix; a value stands there all the same, so that integers stay integers.
        return pdf[part].assign(_prefix=np.concatenate([running[:1], running[:-1]]), _has_prefix=np.arange(len(running)) > 0)

    prefix = totals.groupBy(*keys).applyInPandas(chain, prefix_schema) if keys else \
        totals.withColumn("_one", F.lit(1)).groupBy("_one").applyInPandas(
            lambda p: chain(p.drop(columns=["_one"])), prefix_schema)
    joined = local.join(prefix, on=part)
    result_schema = T.StructType(local_schema.fields + before)
    out_cols = [c for c in cols if c != BUCKET]

    def combine(batches):
        for pdf in batches:
            loc = pdf["_local"].to_numpy()
            pre = pdf["_prefix"]
            merged = loc.copy()
            has = pdf["_has_prefix"].to_numpy(dtype=bool)
            if has.any():
                left, right = pre.to_numpy()[has].astype(loc.dtype), loc[has]
                merged[has] = fn(left, right) if isinstance(fn, np.ufunc) else \
                    np.array([fn(a, b) for a, b in zip(left, right)], dtype=loc.dtype)
            yield pdf[out_cols].assign(**{name: merged})

    out_schema = T.StructType([data.schema[c] for c in out_cols] + [T.StructField(name, vtype)])
    return joined.select(*[c for c in result_schema.fieldNames()]).mapInPandas(combine, out_schema)
