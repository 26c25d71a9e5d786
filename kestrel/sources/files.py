"""Growing text files: complete lines from a log of appended byte chunks.

A file's bytes are its chunks joined in append order. Lines end at ``\\n``
(a ``\\r`` right before it belongs to the ending); bytes after the last
``\\n`` are an unfinished line and are held back. A chunk may cut a line,
even inside a multi-byte character, so lines are assembled from byte
segments before they are decoded.

Batch plan: each chunk is cut at its newlines by a small Arrow-batched
helper; a bucketed running sum per file gives each chunk's byte offset and
the number of newlines before it, which numbers every segment's line; the
segments of one line (a handful of chunks at most) are grouped and joined.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.scan import choose_buckets, keyed_scan, running_sum

SEGMENTS_TYPE = T.StructType([
    T.StructField("newlines", T.IntegerType()),
    T.StructField("last_newline", T.IntegerType()),
    T.StructField("segments", T.ArrayType(T.StructType([
        T.StructField("offset", T.IntegerType()), T.StructField("data", T.BinaryType())]))),
])


@F.pandas_udf(SEGMENTS_TYPE)
def chunk_segments(chunks: pd.Series) -> pd.DataFrame:
    """Cut each chunk at ``\\n``: newline count, last newline position, segments."""
    newlines, last, segments = [], [], []
    for chunk in chunks:
        data = bytes(chunk)
        parts = data.split(b"\n")
        offsets, pos = [], 0
        for part in parts:
            offsets.append(pos)
            pos += len(part) + 1
        newlines.append(len(parts) - 1)
        last.append(data.rfind(b"\n"))
        segments.append([{"offset": o, "data": p} for o, p in zip(offsets, parts)])
    return pd.DataFrame({"newlines": newlines, "last_newline": last, "segments": segments})


def chunk_positions(appends: DataFrame, width: int | None = None) -> DataFrame:
    """Per chunk: file_name, append_no, length, newlines, last_newline,
    segments, ``base`` (byte offset of its first byte) and ``lines_before``."""
    chunks = appends.select("file_name", "append_no", F.octet_length("chunk").cast("long").alias("length"),
                            chunk_segments("chunk").alias("s"))
    chunks = chunks.select("file_name", "append_no", "length", "s.newlines", "s.last_newline", "s.segments")
    if width is None:
        width = choose_buckets(appends, "append_no")
    scanned = keyed_scan(chunks, ["file_name"], ["append_no"],
                         [running_sum("length", "_end"), running_sum(F.col("newlines").cast("long"), "_nl")],
                         width)
    return scanned.select("file_name", "append_no", "length", "newlines", "last_newline", "segments",
                          (F.col("_end") - F.col("length")).alias("base"),
                          (F.col("_nl") - F.col("newlines")).alias("lines_before"))


def complete_lines(appends: DataFrame, width: int | None = None) -> DataFrame:
    """One row per complete line: file_name, byte_offset, line (decoded, ending removed).

    A segment between two newlines of the same chunk is a whole line and
    needs no shuffle. Only a chunk's first and last segments can belong to a
    line that crosses chunks; just those (two per chunk at most) are grouped
    by line number and joined.
    """
    return lines_at(chunk_positions(appends, width))


def lines_at(pos: DataFrame) -> DataFrame:
    """:func:`complete_lines` of chunks with known positions."""
    seg = pos.select("file_name", "base", "lines_before", "newlines",
                     F.posexplode("segments").alias("i", "seg"))
    seg = seg.select("file_name",
                     (F.col("lines_before") + F.col("i")).alias("line_no"),
                     (F.col("base") + F.col("seg.offset")).alias("at"),
                     F.col("seg.data").alias("data"),
                     (F.col("i") < F.col("newlines")).alias("ends_line"),
                     ((F.col("i") > 0) & (F.col("i") < F.col("newlines"))).alias("inside"))

    def decode(data):
        return F.regexp_replace(data.cast("string"), "\r\\z", "")

    inside = seg.filter("inside").select("file_name", F.col("at").alias("byte_offset"),
                                         decode(F.col("data")).alias("line"))
    edges = seg.filter(~F.col("inside")).groupBy("file_name", "line_no").agg(
        F.min("at").alias("byte_offset"), F.max("ends_line").alias("complete"),
        F.sort_array(F.collect_list(F.struct("at", "data"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b"").cast("binary"), lambda acc, p: F.concat(acc, p["data"]))
    crossing = edges.filter("complete").select("file_name", "byte_offset", decode(joined).alias("line"))
    return inside.unionByName(crossing)


def unfinished_lines(pos: DataFrame) -> DataFrame:
    """Per file with positioned chunks: next_append, committed (offset after the last line ending), and the bytes after it."""
    own_end = F.when(F.col("last_newline") >= 0, F.col("base") + F.col("last_newline") + 1)
    ends = pos.groupBy("file_name").agg((F.max("append_no") + 1).alias("next_append"), F.coalesce(F.max(own_end), F.lit(0)).cast("long").alias("committed"))
    rest = (pos.select("file_name", "base", own_end.alias("own_end"), F.element_at("segments", -1)["data"].alias("data"))
            .join(ends, "file_name").where((F.col("own_end") == F.col("committed")) | (F.col("base") >= F.col("committed")))
            .groupBy("file_name").agg(F.sort_array(F.collect_list(F.struct("base", "data"))).alias("parts")))
    joined = F.aggregate("parts", F.lit(b"").cast("binary"), lambda acc, part: F.concat(acc, part["data"]))
    return ends.join(rest, "file_name", "left").select(
        "file_name", "next_append", "committed", F.coalesce(joined, F.lit(b"").cast("binary")).alias("pending"))


def file_offsets(appends: DataFrame, width: int | None = None) -> DataFrame:
    """Per file: appends, bytes_total, complete_lines, committed_offset, pending_bytes."""
    pos = chunk_positions(appends, width)
    g = pos.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("appends"), F.sum("length").alias("bytes_total"),
        F.sum("newlines").cast("long").alias("complete_lines"),
        F.coalesce(F.max(F.when(F.col("last_newline") >= 0, F.col("base") + F.col("last_newline") + 1)),
                   F.lit(0)).cast("long").alias("committed_offset"))
    return g.withColumn("pending_bytes", F.col("bytes_total") - F.col("committed_offset"))
