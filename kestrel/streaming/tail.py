"""Tailing growing files as a stream of appended chunks.

Per file, the state holds the next expected append number, the committed
byte offset (just after the last emitted line ending) and the bytes of the
unfinished line after it. Each micro-batch appends the file's new chunks to
those bytes, emits every complete line with its byte offset, and keeps the
rest. A stopped query resumes from the stored offsets; a replayed append is
ignored; a missing append fails the query rather than emit a broken line.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("line", T.StringType()),
])

TAIL_STATE = T.StructType([
    T.StructField("next_append", T.LongType()),
    T.StructField("committed", T.LongType()),
    T.StructField("pending", T.BinaryType()),
])


class MissingAppend(RuntimeError):
    """An append of a file is missing; lines after it cannot be cut."""


def split_complete_lines(data: bytes, base: int) -> tuple[list[tuple[int, str]], int]:
    """Complete lines of ``data`` (starting at file offset ``base``) and bytes consumed."""
    out, pos = [], 0
    while True:
        end = data.find(b"\n", pos)
        if end < 0:
            return out, pos
        line = data[pos:end]
        if line.endswith(b"\r"):
            line = line[:-1]
        out.append((base + pos, line.decode("utf-8")))
        pos = end + 1


def tail_lines_stream(appends: DataFrame) -> DataFrame:
    """Complete lines (file_name, byte_offset, line) of a stream of appends."""

    def step(key, frames, state):
        next_append, committed, pending = state.get if state.exists else (0, 0, b"")
        pdf = pd.concat(list(frames), ignore_index=True).drop_duplicates("append_no").sort_values("append_no")
        pdf = pdf[pdf["append_no"] >= next_append]
        if len(pdf):
            expected = list(range(next_append, next_append + len(pdf)))
            if list(pdf["append_no"]) != expected:
                raise MissingAppend(f"{key[0]}: appends {list(pdf['append_no'])[:5]} after {next_append - 1}")
            data = bytes(pending) + b"".join(bytes(c) for c in pdf["chunk"])
            lines, used = split_complete_lines(data, committed)
            state.update((next_append + len(pdf), committed + used, data[used:]))
            yield pd.DataFrame({"file_name": [key[0]] * len(lines),
                                "byte_offset": [o for o, _ in lines], "line": [t for _, t in lines]})

    return appends.select("file_name", "append_no", "chunk").groupBy("file_name").applyInPandasWithState(
        step, LINE_SCHEMA, TAIL_STATE, "append", GroupStateTimeout.NoTimeout)
