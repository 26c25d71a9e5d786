"""Dropping long passages that an earlier text already has.

Every run of ``window`` words is an edge of a De Bruijn graph over the corpus: it
leads from its first words to its last ones. The graph is built as genome
assemblers do it. Each edge belongs to the bucket of its smallest hashed
stretch of a few words (its minimizer), so equal edges meet in one bucket wherever
they stand, and the edges along a text reach a bucket as compact paths rather
than one by one. A bucket finds, for each edge, the smallest id of a text that
has it, and returns the paths that later texts repeat, by their places in these
texts. Joining the paths of a text with the text itself removes what they cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.word_hashes import blocks, byte_classes, find_words, joined, sequence_hashes

CLASSES = byte_classes(b" \t\n\x0b\x0c\r")
#: Words of a minimizer.
SEED_WORDS = 5
BLOCK_BYTES = 4 << 20
#: Longest text, in words, whose places are told apart; the rest of a place tells different texts of one id apart.
PLACE_BITS = 40
OWN, NAME, BUCKET, DATA, PATHS = "_own", "_text_name", "_bucket", "_edges", "_paths"
PATH = np.dtype([("doc", "<i8"), ("place", "<i8"), ("edges", "<u4")])


def _smallest(values: np.ndarray, length: int) -> np.ndarray:
    """Where the smallest of each ``length`` neighbours stands, the first of equal ones."""
    best, at = values[:len(values) - length + 1].copy(), np.arange(len(values) - length + 1)
    for i in range(1, length):
        other = values[i:i + len(best)]
        less = other < best
        best[less] = other[less]
        at[less] = np.flatnonzero(less) + i
    return at


def _runs(*same: np.ndarray) -> np.ndarray:
    """Where a run of rows begins that agree in all of ``same``."""
    starts = np.zeros(len(same[0]), bool)
    starts[:1] = True
    for values in same:
        starts[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(starts)


def _edges(texts: list[bytes | None], docs: np.ndarray, names: np.ndarray, window: int):
    """Edge hashes of texts, with their minimizers, the id of each one's text and its place there."""
    data, begins = joined(texts)
    starts, _, words = find_words(data, CLASSES)
    if len(words) < window:
        return None
    row = np.searchsorted(begins, starts, "right") - 1
    first = np.searchsorted(row, np.arange(len(texts)))
    seeds = sequence_hashes(words, SEED_WORDS)
    at = _smallest(seeds, window - SEED_WORDS + 1)
    whole = np.flatnonzero(row[:len(at)] == row[window - 1:])
    row, at = row[whole], at[whole]
    return sequence_hashes(words, window)[whole], seeds[at], at, docs[row], (whole - first[row]) | names[row] << PLACE_BITS


def _bucket_edges(batches: Iterator[pa.RecordBatch], buckets: int, window: int) -> Iterator[pa.RecordBatch]:
    """Paths of edges by bucket: all edges of a block of texts but those that an earlier text of the block has."""
    for held in blocks(batches, 2, BLOCK_BYTES):
        docs, names = (np.concatenate([batch.column(i).to_numpy() for batch in held]) for i in (0, 1))
        order = np.argsort(docs, kind="stable")
        texts = [text for batch in held for text in batch.column(2).to_pylist()]
        found = _edges([texts[i] for i in order], docs[order], names[order], window)
        if found is None or not len(found[0]):
            continue
        edges, seeds, at, doc, place = found
        _, first, which = np.unique(edges, return_index=True, return_inverse=True)
        known = doc > doc[first[which]]
        starts = _runs(at, doc, place >> PLACE_BITS, known)
        sizes = np.diff(starts, append=len(edges))
        paths = np.empty(len(starts), PATH)
        paths["doc"], paths["place"], paths["edges"] = doc[starts], place[starts], sizes
        bucket = (seeds[starts] % np.uint64(buckets)).astype(np.int32)
        order = np.lexsort((bucket, known[starts]))
        new = int(np.sum(~known[starts]))
        cuts = _runs(bucket[order], known[starts][order])
        out = {BUCKET: [], DATA: [], PATHS: []}
        spread = np.repeat(np.arange(len(starts)), sizes)
        rank = np.empty(len(starts), np.int64)
        rank[order] = np.arange(len(starts))
        by_path = np.argsort(rank[spread], kind="stable")
        ends = np.concatenate([[0], np.cumsum(sizes[order])])
        for begin, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(order)], strict=True):
            out[BUCKET].append(int(bucket[order[begin]]))
            out[PATHS].append(paths[order[begin:end]].tobytes())
            out[DATA].append(edges[by_path[ends[begin]:ends[end]]].tobytes() if begin < new else None)
        yield pa.RecordBatch.from_pydict(out, pa.schema([(BUCKET, pa.int32()), (DATA, pa.binary()), (PATHS, pa.binary())]))


def _repeated(paths: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The parts of ``paths`` whose edges a text with a smaller id has."""
    path = np.repeat(np.arange(len(paths)), paths["edges"])
    doc = paths["doc"][path]
    order = np.argsort(edges)
    starts = _runs(edges[order])
    earliest = np.minimum.reduceat(doc[order], starts) if len(starts) else doc
    later = np.empty(len(edges), bool)
    later[order] = doc[order] > np.repeat(earliest, np.diff(starts, append=len(edges)))
    begins = np.cumsum(paths["edges"], dtype=np.int64) - paths["edges"]
    hit = np.flatnonzero(later)
    starts = _runs(path[hit], hit - np.arange(len(hit)))
    found = np.empty(len(starts), PATH)
    own = path[hit[starts]]
    found["doc"], found["edges"] = paths["doc"][own], np.diff(starts, append=len(hit))
    found["place"] = paths["place"][own] + hit[starts] - begins[own]
    return found


def _match_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Paths that repeat an earlier text, from all edges of each bucket."""
    def listed(found: np.ndarray) -> pa.RecordBatch:
        place = found["place"]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.ascontiguousarray(found["doc"])), pa.array(place >> PLACE_BITS),
             pa.array((place & ((1 << PLACE_BITS) - 1)) << 16 | found["edges"])], [OWN, NAME, PATHS])

    bucket, paths, edges = None, [], []

    def close():
        if paths:
            yield listed(_repeated(np.frombuffer(b"".join(paths), PATH), np.frombuffer(b"".join(edges), np.uint64)))

    for batch in batches:
        for number, data, held in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if number != bucket:
                yield from close()
                bucket, paths, edges = number, [], []
            if data is None:  # an earlier text of the same block has them
                yield listed(np.frombuffer(held, PATH))
            else:
                paths.append(held)
                edges.append(data)
    yield from close()


def repeated_paths(texts: DataFrame, window: int = 13) -> DataFrame:
    """Where texts repeat a window of one with a smaller id: ``_own`` id, text name and packed start and number of windows."""
    spark = texts.sparkSession
    buckets = 8 * max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    dealt = texts.where(f"{OWN} is not null and text is not null").mapInArrow(
        lambda batches: _bucket_edges(batches, buckets, window), f"{BUCKET} int, {DATA} binary, {PATHS} binary")
    return dealt.repartition(BUCKET).sortWithinPartitions(BUCKET).mapInArrow(_match_buckets, f"{OWN} long, {NAME} long, {PATHS} long")


def drop_repeated_spans(df: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """``df`` with ``kept_text``, ``n_words`` and ``n_removed``.

    Words are what stands between ASCII white space. A word goes if one of the
    runs of ``window`` words that cover it also starts in a text with a smaller
    id; all texts are judged as they came. The words left are joined by a space.
    Null texts have no words. Rows with a null id stay whole and take nothing
    from others. Rows with equal ids, repeated or not, take nothing from each
    other. Columns of ``df`` with the names of new ones are replaced.
    """
    added = [("kept_text", T.StringType()), ("n_words", T.LongType()), ("n_removed", T.LongType())]
    kept = [f for f in df.schema.fields if f.name.lower() not in {name for name, _ in added}]
    source = F.col(text).cast("binary")
    name = F.xxhash64(text).bitwiseAND(F.lit((1 << 62 - PLACE_BITS) - 1))
    paths = (repeated_paths(df.select(F.col(id_column).cast("long").alias(OWN), name.alias(NAME), source.alias("text")), window)
             .groupBy(OWN, NAME).agg(F.collect_list(PATHS).alias(PATHS)))
    others = [f for f in kept if f.name.lower() != text.lower()]
    row = T.StructType(others or [T.StructField("_", T.IntegerType())])
    packed = df.select(F.struct(*[f.name for f in others] or [F.lit(0).alias("_")]).alias("row"), F.col(id_column).cast("long").alias(OWN),
                       name.alias(NAME), source.alias(DATA)).mapInArrow(
        _pack, T.StructType([T.StructField("row", row), T.StructField(OWN, T.LongType()), T.StructField(NAME, T.LongType()), T.StructField(DATA, T.BinaryType())]))
    found = packed.join(paths, [OWN, NAME], "left").select("row", DATA, PATHS)

    def cut(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [data and unpack(data) for data in part.column(1).to_pylist()]
                rows = [_without(value or b"", held, window) for value, held in zip(texts, part.column(2), strict=True)]
                old = iter(part.column(0).flatten())
                columns = [next(old) if f in others else pa.array(texts, pa.binary()).cast(pa.string()) for f in kept]
                new = [pa.array(values, kind) for values, kind in
                       zip(zip(*rows, strict=True), (pa.string(), pa.int64(), pa.int64()), strict=True)]
                yield pa.RecordBatch.from_arrays([*columns, *new], [f.name for f in kept] + [name for name, _ in added])

    return found.mapInArrow(cut, T.StructType(kept + [T.StructField(name, kind) for name, kind in added]))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compresses texts one by one, which halves what Spark's own compression of a shuffle leaves."""
    pack = zstandard.ZstdCompressor().compress
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            texts = pa.array([None if data is None else pack(data) for data in part.column(3).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns[:3], texts], part.schema.names)


def _without(text: bytes, paths: pa.ListScalar, window: int) -> tuple[str, int, int]:
    """``text`` without the words that ``paths`` cover, and how many words it had and lost."""
    words = text.split()
    if not paths.is_valid:
        return b" ".join(words).decode(), len(words), 0
    packed = paths.values.to_numpy()
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, packed >> 16, 1)
    np.add.at(change, (packed >> 16) + (packed & 0xFFFF) + window - 1, -1)
    left = np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()
    return b" ".join([words[i] for i in left]).decode(), len(words), len(words) - len(left)
