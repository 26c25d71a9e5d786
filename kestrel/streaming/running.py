"""Running aggregates on streams, one output per record, in keyed state.

The streaming form of ``kestrel.operators.running`` with ``emit="each"``.
Per key, the state holds each aggregate's value so far. Within a
micro-batch a key's rows are sorted by ``order`` and the aggregates are
computed with vectorized cumulative operations seeded from the state:

* ``("sum", col)``, ``("count", None)``, ``("max", col)``, ``("min", col)``
* ``("first", col)``: the value of the key's first row
* ``("max_by", (col, payload))``: the whole row (order value and payload)
  with the largest ``col``, later ties winning; ``("min_by", ...)``: the
  smallest, earlier ties winning.

A key's rows of one micro-batch are handled by one task, as any per-record
keyed stream; ``emit="final"`` batch jobs have no such limit.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout


def _best(values: np.ndarray, prev_value, largest: bool) -> np.ndarray:
    """Index of the running best row per row; -1 means the stored best.

    Largest: a row at or above everything before it wins (later ties win).
    Smallest: a row strictly below everything before it wins (earlier ties win).
    """
    vals = values.astype(float)
    n = len(vals)
    if n == 0:
        return np.empty(0, dtype=np.int64)
    seed = (-np.inf if largest else np.inf) if prev_value is None else float(prev_value)
    acc = np.maximum.accumulate if largest else np.minimum.accumulate
    before = acc(np.concatenate([[seed], vals]))[:-1]
    new = vals >= before if largest else vals < before
    if prev_value is None:
        new[0] = True
    return np.maximum.accumulate(np.where(new, np.arange(n), -1))


def running_stream(stream: DataFrame, key: str, order: str, specs: dict[str, tuple[str, object]]) -> DataFrame:
    """Add one column per spec to every row of ``stream``, per ``key`` in ``order``."""
    fields = list(stream.schema.fields)
    by_name = {f.name: f for f in fields}
    out_fields, state_fields = list(fields), []
    for name, (kind, arg) in specs.items():
        if kind in ("sum", "max", "min", "first"):
            dtype = T.LongType() if kind == "sum" and isinstance(by_name[arg].dataType, T.IntegralType) \
                else by_name[arg].dataType
            out_fields.append(T.StructField(name, dtype))
            state_fields.append(T.StructField(name, dtype))
        elif kind == "count":
            out_fields.append(T.StructField(name, T.LongType()))
            state_fields.append(T.StructField(name, T.LongType()))
        elif kind in ("max_by", "min_by"):
            col, payload = arg
            best = T.StructType([T.StructField(col, by_name[col].dataType),
                                 T.StructField(order, by_name[order].dataType),
                                 T.StructField(payload, by_name[payload].dataType)])
            out_fields.append(T.StructField(name, best))
            state_fields += [T.StructField(f"{name}__v", by_name[col].dataType),
                             T.StructField(f"{name}__o", by_name[order].dataType),
                             T.StructField(f"{name}__p", by_name[payload].dataType)]
        else:
            raise ValueError(f"unknown running aggregate {kind!r}")
    out_schema, state_schema = T.StructType(out_fields), T.StructType(state_fields)
    names = [f.name for f in fields]

    def step(group_key, frames, state):
        saved = dict(zip(state_schema.fieldNames(), state.get)) if state.exists else {}
        pdf = pd.concat(list(frames), ignore_index=True).sort_values(order, kind="stable")
        pdf = pdf.drop_duplicates(subset=[order])[names].reset_index(drop=True)
        new_state = {}
        for name, (kind, arg) in specs.items():
            if kind == "count":
                vals = saved.get(name, 0) + np.arange(1, len(pdf) + 1, dtype=np.int64)
            elif kind == "sum":
                vals = saved.get(name, 0) + pdf[arg].cumsum().to_numpy()
            elif kind in ("max", "min"):
                series = pdf[arg]
                if name in saved and saved[name] is not None:
                    series = pd.concat([pd.Series([saved[name]]), series], ignore_index=True)
                    vals = (series.cummax() if kind == "max" else series.cummin()).to_numpy()[1:]
                else:
                    vals = (series.cummax() if kind == "max" else series.cummin()).to_numpy()
            elif kind == "first":
                first = saved[name] if name in saved else pdf[arg].iloc[0]
                vals = np.array([first] * len(pdf), dtype=object)
            else:
                col, payload = arg
                prev = saved.get(f"{name}__v")
                idx = _best(pdf[col].to_numpy(), prev, kind == "max_by")
                rows = []
                for i in idx:
                    if i < 0:
                        rows.append((prev, saved[f"{name}__o"], saved[f"{name}__p"]))
                    else:
                        rows.append((pdf[col].iat[i], pdf[order].iat[i], pdf[payload].iat[i]))
                vals = pd.Series(rows, dtype=object).map(lambda t: {col: t[0], order: t[1], payload: t[2]})
                last = rows[-1]
                new_state.update({f"{name}__v": last[0], f"{name}__o": last[1], f"{name}__p": last[2]})
                pdf[name] = vals.to_numpy()
                continue
            pdf[name] = vals
            new_state[name] = vals[-1]
        state.update(tuple(new_state[f] for f in state_schema.fieldNames()))
        yield pdf

    return stream.groupBy(key).applyInPandasWithState(step, out_schema, state_schema, "append",
                                                      GroupStateTimeout.NoTimeout)
