"""Adding columns that plain Python computes, a few hundred rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPAN_TYPE = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
ARROW_TYPES = {
    "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(),
    "array<struct<kind:string,start:int,end:int>>": pa.list_(SPAN_TYPE),
}


def with_python_columns(df: DataFrame, column: str, fields: Sequence[tuple[str, str]],
                        make: Callable[[], Callable[[list], Sequence[Sequence]]], rows: int = 256) -> DataFrame:
    """``with_arrow_columns`` for a function that takes a list of Python values."""
    def listed():
        compute = make()
        return lambda values: compute(values.to_pylist())

    return with_arrow_columns(df, column, fields, listed, rows)


def with_arrow_columns(df: DataFrame, column: str, fields: Sequence[tuple[str, str]],
                       make: Callable[[], Callable[[pa.Array], Sequence[Sequence]]], rows: int = 256) -> DataFrame:
    """``df`` with ``fields`` (name, type) computed from ``column``.

    ``make()`` runs once per task and returns a function from an array of values
    to one list per field. Rows stay where they are: nothing is shuffled, and
    at most ``rows`` rows are worked on at once, so memory follows the longest
    texts and not the table. A field replaces a column of ``df`` that has its
    name; all other columns pass through unchanged.
    """
    new = {name.lower() for name, _ in fields}
    kept = [(i, field) for i, field in enumerate(df.schema.fields) if field.name.lower() not in new]
    source = [name.lower() for name in df.columns].index(column.lower())
    added = T.StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in fields))
    schema = T.StructType([field for _, field in kept] + added.fields)
    types = [ARROW_TYPES[kind] for _, kind in fields]

    def run(batches):
        compute = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                values = compute(part.column(source))
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i, _ in kept] + [pa.array(v, t) for v, t in zip(values, types, strict=True)],
                    names=schema.names)
        pa.default_memory_pool().release_unused()  # a worker waits for its next task with what it needs only

    return df.mapInArrow(run, schema)
