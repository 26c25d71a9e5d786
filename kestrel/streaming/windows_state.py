"""Count windows and processing-time sessions on streams, in keyed state.

Count windows keep, per key, the number of rows seen and the open window's
partial sum; a window is emitted when its ``size``-th row arrives, and the
incomplete tail stays in state. A keyless count window is keyed by a
constant and is therefore serial, like any global order on a stream.

Processing-time sessions keep, per key, the open session (first and last
arrival, rows, sum). A row arriving more than ``gap`` after the last one
closes the session; a processing-time timeout closes it when no row comes,
even while the input is idle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout


def count_windows_stream(stream: DataFrame, key: str | None, order: str, value: str, size: int) -> DataFrame:
    """Full windows of ``size`` consecutive rows per key: key, window_index, total, first/last order.

    ``order`` is a delivery id: a copy arriving in a later batch is dropped.
    """
    stream = stream.dropDuplicates([order])
    data = stream if key else stream.withColumn("_all", F.lit(""))
    key_col = key or "_all"
    out_schema = T.StructType([
        T.StructField("key", T.StringType()), T.StructField("window_index", T.LongType()),
        T.StructField("total", T.LongType()), T.StructField(f"first_{order}", T.LongType()),
        T.StructField(f"last_{order}", T.LongType())])
    state_schema = T.StructType([T.StructField("seen", T.LongType()), T.StructField("acc", T.LongType()),
                                 T.StructField("first", T.LongType())])

    def step(group_key, frames, state):
        seen, acc, first = state.get if state.exists else (0, 0, None)
        pdf = pd.concat(list(frames), ignore_index=True).sort_values(order).drop_duplicates(order)
        rows = []
        for o, v in zip(pdf[order].to_numpy(), pdf[value].to_numpy()):
            if seen % size == 0:
                acc, first = 0, int(o)
            acc += int(v)
            seen += 1
            if seen % size == 0:
                rows.append((str(group_key[0]), seen // size - 1, acc, first, int(o)))
        state.update((seen, acc, first))
        yield pd.DataFrame(rows, columns=out_schema.fieldNames())

    return data.groupBy(key_col).applyInPandasWithState(step, out_schema, state_schema, "append",
                                                        GroupStateTimeout.NoTimeout)


def proc_sessions_stream(stream: DataFrame, key: str | None, ts: str, value: str, gap_seconds: float) -> DataFrame:
    """Processing-time sessions per key, closed by a later row or by the clock."""
    data = stream if key else stream.withColumn("_all", F.lit(""))
    key_col = key or "_all"
    gap_us = int(gap_seconds * 1_000_000)
    out_schema = T.StructType([
        T.StructField("key", T.StringType()), T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()), T.StructField("rows", T.LongType()),
        T.StructField("total", T.LongType())])
    state_schema = T.StructType([T.StructField("first", T.LongType()), T.StructField("last", T.LongType()),
                                 T.StructField("rows", T.LongType()), T.StructField("total", T.LongType())])

    def emit(k, first, last, rows, total):
        return (k, pd.Timestamp(first, unit="us"), pd.Timestamp(last + gap_us, unit="us"), rows, total)

    def step(group_key, frames, state):
        k = str(group_key[0])
        out = []
        if state.hasTimedOut:
            if state.exists:
                out.append(emit(k, *state.get))
            state.remove()
        else:
            current = state.get if state.exists else None
            pdf = pd.concat(list(frames), ignore_index=True)
            times = pd.to_datetime(pdf[ts]).astype("datetime64[us]").astype(np.int64).to_numpy()
            values = pdf[value].to_numpy()
            for t, v in sorted(zip(times, values)):
                t, v = int(t), int(v)
                if current is not None and t - current[1] > gap_us:
                    out.append(emit(k, *current))
                    current = None
                current = (t, t, 1, v) if current is None else (
                    min(current[0], t), max(current[1], t), current[2] + 1, current[3] + v)
            state.update(current)
            state.setTimeoutDuration(int(gap_seconds * 1000))
        yield pd.DataFrame(out, columns=out_schema.fieldNames())

    return data.groupBy(key_col).applyInPandasWithState(step, out_schema, state_schema, "append",
                                                        GroupStateTimeout.ProcessingTimeTimeout)
