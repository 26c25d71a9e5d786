"""A streaming source that tails growing text files on shared storage.

Offsets are ``{path: byte}``: for every file, the position just after its
last complete line. Each micro-batch reads, for every file that grew, the
byte range from its committed offset to its newest line end, so a line is
emitted once, whole, and only after its ``\\n`` has landed; an unfinished
last line waits for a later batch. Large ranges are split into several
input partitions, each read on an executor: a partition skips the line it
starts inside and finishes the line it ends inside, so every line is read
by exactly one partition. A file that gets shorter than its committed
offset fails the query.

Register once per session, then read::

    register_growing_files(spark)
    lines = (spark.readStream.format("growing_files")
             .option("path", "/shared/spool").option("pattern", "*.txt").load())
"""

from __future__ import annotations

import glob
import os
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "file_name string, byte_offset long, line string"
TAIL_BLOCK = 64 * 1024


def last_line_end(path: str, start: int, size: int) -> int:
    """Position after the last ``\\n`` in ``[start, size)``, or ``start`` if none."""
    with open(path, "rb") as fh:
        pos = size
        while pos > start:
            lo = max(start, pos - TAIL_BLOCK)
            fh.seek(lo)
            block = fh.read(pos - lo)
            hit = block.rfind(b"\n")
            if hit >= 0:
                return lo + hit + 1
            pos = lo
    return start


@dataclass
class ByteRange(InputPartition):
    path: str
    name: str
    begin: int
    split_start: int
    split_end: int


class GrowingFilesReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.root = options["path"]
        self.pattern = options.get("pattern", "*")
        self.split_bytes = int(options.get("splitBytes", str(64 * 1024 * 1024)))
        self.committed: dict[str, int] = {}

    def _files(self) -> list[str]:
        return sorted(p for p in glob.glob(os.path.join(self.root, "**", self.pattern), recursive=True)
                      if os.path.isfile(p))

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        offsets = dict(self.committed)
        for path in self._files():
            name = os.path.relpath(path, self.root)
            done = offsets.get(name, 0)
            size = os.path.getsize(path)
            if size < done:
                raise RuntimeError(f"{name} shrank from {done} to {size} bytes")
            offsets[name] = last_line_end(path, done, size)
        return offsets

    def partitions(self, start: dict, end: dict) -> list[ByteRange]:
        parts = []
        for name, stop in sorted(end.items()):
            begin = start.get(name, 0)
            if stop < begin:
                raise RuntimeError(f"{name} shrank below its committed offset {begin}")
            pos = begin
            while pos < stop:
                nxt = min(stop, pos + self.split_bytes)
                parts.append(ByteRange(os.path.join(self.root, name), name, begin, pos, nxt))
                pos = nxt
        return parts

    def read(self, partition: ByteRange):
        with open(partition.path, "rb") as fh:
            pos = partition.split_start
            if pos > partition.begin:
                fh.seek(pos - 1)
                if fh.read(1) != b"\n":
                    fh.readline()
                pos = fh.tell()
            else:
                fh.seek(pos)
            while pos < partition.split_end:
                raw = fh.readline()
                if not raw.endswith(b"\n"):
                    break
                line = raw[:-1]
                if line.endswith(b"\r"):
                    line = line[:-1]
                yield (partition.name, pos, line.decode("utf-8"))
                pos += len(raw)

    def commit(self, end: dict) -> None:
        self.committed = dict(end)


class GrowingFilesSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return GrowingFilesReader(dict(self.options))


def register_growing_files(spark: SparkSession) -> None:
    spark.dataSource.register(GrowingFilesSource)
