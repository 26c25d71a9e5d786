"""Recoverable keyed state: running counts that emit on every record.

``applyInPandasWithState`` keeps one count per key in the state store,
which is checkpointed with every micro-batch. Within a batch a key's rows
are sorted by the order columns, numbered on from the stored count, and
all emitted; the last number is stored. After a failure the query restarts
from the last committed batch, so nothing is lost or counted twice.

Poison records: when a key equal to ``poison`` is met, its row ids are
recorded in ``marker_dir`` (shared storage) and the task fails, which fails
the query. The restarted query reads the recorded ids and filters them out
before the state, so the poison is skipped and the rest is replayed.
"""

from __future__ import annotations

import glob
import json
import os
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout


class PoisonRecord(RuntimeError):
    """A poison record was met; the query fails and is restarted."""


def recorded_poison(marker_dir: str | None) -> list[int]:
    if not marker_dir:
        return []
    ids: list[int] = []
    for path in glob.glob(os.path.join(marker_dir, "*.json")):
        with open(path, encoding="utf-8") as fh:
            ids.extend(json.load(fh))
    return sorted(set(ids))


def running_count_stream(stream: DataFrame, key: str, order: list[str], id_col: str = "line_id",
                         poison: str | None = None, marker_dir: str | None = None,
                         count: str = "count") -> DataFrame:
    """Per ``key``, the number of its rows so far, one output row per input row."""
    skip = recorded_poison(marker_dir)
    if skip:
        stream = stream.filter(~F.col(id_col).isin(skip))
    out_schema = T.StructType(stream.schema.fields + [T.StructField(count, T.LongType())])
    names = stream.columns

    def step(group_key, frames, state):
        stored = state.get[0] if state.exists else 0
        pdf = pd.concat(list(frames), ignore_index=True).sort_values(order, kind="stable")
        pdf = pdf.drop_duplicates(subset=order)
        if poison is not None and group_key[0] == poison:
            os.makedirs(marker_dir, exist_ok=True)
            path = os.path.join(marker_dir, f"{uuid.uuid4().hex}.json")
            with open(path, "w", encoding="utf-8") as fh:
                json.dump([int(v) for v in pdf[id_col]], fh)
            raise PoisonRecord(f"poison record {group_key[0]!r} at {id_col} {int(pdf[id_col].iloc[0])}")
        numbers = stored + np.arange(1, len(pdf) + 1, dtype="int64")
        state.update((int(numbers[-1]),))
        yield pdf[names].assign(**{count: numbers})

    return stream.groupBy(key).applyInPandasWithState(
        step, out_schema, T.StructType([T.StructField("n", T.LongType())]), "append",
        GroupStateTimeout.NoTimeout)


def stateful_map_stream(stream: DataFrame, key: str, order: list[str], state_schema: T.StructType,
                        out_schema: T.StructType, step) -> DataFrame:
    """General keyed state: ``step(state, row) -> (state, out_row)`` per record.

    ``state`` is a tuple matching ``state_schema`` (``None`` when unset) and
    ``out_row`` a tuple matching ``out_schema``. A key's rows of one
    micro-batch are processed in ``order``; the final state is stored in the
    checkpointed state store.
    """
    names = out_schema.fieldNames()

    def run(group_key, frames, state):
        current = tuple(state.get) if state.exists else None
        pdf = pd.concat(list(frames), ignore_index=True).sort_values(order, kind="stable")
        out = []
        for row in pdf.itertuples(index=False):
            current, emitted = step(current, row)
            out.append(emitted)
        if current is not None:
            state.update(tuple(current))
        yield pd.DataFrame(out, columns=names)

    return stream.groupBy(key).applyInPandasWithState(run, out_schema, state_schema, "append",
                                                      GroupStateTimeout.NoTimeout)
