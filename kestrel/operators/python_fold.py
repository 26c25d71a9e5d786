"""Running folds whose accumulator is any Python object: a mean, a set, a small sketch.

The user gives ``step``, which takes one more value into an accumulator, and
``merge``, which joins two accumulators of neighbouring stretches. Rows are cut into
buckets by ranges of the order column; each is folded on its own, row by row
and in constant memory, and starts from what the buckets before it add up to.
So a hot key is spread over many tasks.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from kestrel.operators.scan import BUCKET, BucketSpec, bucket_of


def running_fold(df: DataFrame, keys: list[str], order: list[str], value: str, zero: Callable[[], Any],
                 step: Callable[[Any, Any], Any], merge: Callable[[Any, Any], Any], finish: Callable[[Any], Any],
                 name: str, kind: str, width: int | BucketSpec, seed: Callable[[], Any] | None = None) -> DataFrame:
    """Add ``name`` of type ``kind``: ``finish`` of the key's values folded up to this row, in ``order``.

    ``step(zero(), v)`` must be what ``v`` alone comes to, and ``merge`` must be
    associative with ``zero()`` changing nothing; both may change and return their
    first argument. ``seed`` is taken in once per key, before its first row.
    ``order`` must be unique within a key and begin with an integral column; rows
    without it are left out. Null values are passed to ``step``, and a null key is a key of its own.
    """
    rows = df.where(F.col(order[0]).isNotNull()).select(
        F.struct(*keys, F.lit(0).alias("_")).alias("_key"), bucket_of(order[0], width).cast("long").alias(BUCKET),
        F.struct(*order).alias("_order"), F.col(value).alias("_value"), F.struct(*df.columns).alias("_row"))

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, None
        for batch in batches:
            out = []
            for *own, one in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3)), strict=True):
                if own != part:
                    part, held = own, zero()
                held = step(held, one)
                out.append(pickle.dumps(held))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(2), batch.column(4), pa.array(out, pa.binary())],
                                             ["_key", BUCKET, "_order", "_row", "_folded"])

    folded_type = T.StructType([rows.schema[c] for c in ("_key", BUCKET, "_order", "_row")] + [T.StructField("_folded", T.BinaryType())])
    folded = rows.repartition("_key", BUCKET).sortWithinPartitions("_key", BUCKET, "_order").mapInArrow(fold, folded_type)

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, None
        for batch in batches:
            out = []
            for own, last in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if own != key:
                    key, held = own, pickle.dumps((seed or zero)())
                out.append(held)
                held = pickle.dumps(merge(pickle.loads(held), pickle.loads(last)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.binary())], ["_key", BUCKET, "_before"])

    last = folded.groupBy("_key", BUCKET).agg(F.max_by("_folded", "_order").alias("_last"))
    before = last.repartition("_key").sortWithinPartitions("_key", BUCKET).mapInArrow(
        chain, T.StructType([rows.schema["_key"], rows.schema[BUCKET], T.StructField("_before", T.BinaryType())]))
    out_type = T.StructType.fromDDL(f"folded {kind}")[0].dataType

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [finish(merge(pickle.loads(earlier), pickle.loads(own)))
                     for earlier, own in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, to_arrow_type(out_type))], ["_row", name])

    joined = folded.join(before, ["_key", BUCKET]).select("_row", "_before", "_folded")
    return joined.mapInArrow(combine, T.StructType([rows.schema["_row"], T.StructField(name, out_type)])).select("_row.*", name)
