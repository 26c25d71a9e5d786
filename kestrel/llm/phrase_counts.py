"""Phrases of words that stand together more often than their parts suggest.

Texts are indexed in shards: the words of a shard, in sorted order of what
follows them, with the word before each (the Burrows-Wheeler transform).
Putting that word in front of a phrase narrows its interval of the order to
the interval of the longer phrase, so one step extends all phrases at once and
the lengths of the intervals are their counts. Counts are added up over shards.

Phrases grow a word at a time. Before each step, a bit map of fixed size tells
which shorter phrases are frequent in the whole corpus; a phrase is extended
only if all its parts are. The map may let rare ones pass but stops no frequent
one, and the final counts decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.llm.word_hashes import BREAK, blocks, byte_classes, find_words, joined, mixed

CLASSES = byte_classes(b" \t", b".,;:!?\n\x0b\x0c\r")
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Bits of the map of frequent phrases: 8 MB, whatever the size of the corpus.
MAP_BITS = 26
SHARD_BYTES = 8 << 20


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for each pair of word ids."""
    return mixed(first * np.uint64(0x9E3779B97F4A7C15) + second)


def extended(words: np.ndarray, places: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All phrases with one more word in front.

    ``places`` are the phrases' starts in sorted order and ``groups`` numbers
    their intervals. Sorting by the word before keeps the order of the rest, so
    places of a longer phrase are neighbours again. A word 0 ends a piece.
    """
    before = words[places - 1]
    order = np.argsort(before, kind="stable")
    order = order[np.searchsorted(before[order], 1):]
    before, groups = before[order], groups[order]
    begins = np.ones(len(order), bool)
    begins[1:] = (before[1:] != before[:-1]) | (groups[1:] != groups[:-1])
    return places[order] - 1, np.cumsum(begins) - 1


def shard_phrases(ids: np.ndarray, length: int, frequent_pair: Callable | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """Each phrase of ``length`` words of a shard, as ids by position, and its count. An id 0 ends a piece."""
    known, words = np.unique(np.concatenate([[np.uint64(0)], ids, [np.uint64(0)]]), return_inverse=True)
    places, groups = extended(words, np.arange(1, len(words)), np.zeros(len(words) - 1, np.int64))
    for size in range(2, length + 1):
        if size > 2:
            kept = frequent_pair(known[words[places]], known[words[places + 1]])
            places, groups = places[kept], groups[kept]
        places, groups = extended(words, places, groups)
        if size > 2:
            kept = frequent_pair(known[words[places]], known[words[places + 1]])
            places, groups = places[kept], groups[kept]
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    return [known[words[places[starts] + i]] for i in range(length)], np.diff(starts, append=len(groups))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Language, text, and the start, end and id of each word, by shard. Ids differ between languages."""
    for held in blocks(batches, 1, SHARD_BYTES):
        rows: dict[str, list[bytes]] = {}
        for batch in held:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows.setdefault(lang, []).append(text)
        for lang, texts in rows.items():
            data = joined(texts)[0].translate(LOWER)
            starts, ends, hashes = find_words(data, CLASSES)
            if len(starts):
                _, _, name = find_words(lang.encode() or b"-", np.zeros(256, np.uint8))
                yield lang, data, starts, ends, pair_keys(np.broadcast_to(name, len(hashes)), hashes) | np.uint64(1)


def _pieces(data: bytes, starts: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Ids with a 0 between words of different pieces."""
    breaks = np.cumsum(CLASSES[np.frombuffer(data, np.uint8)] == BREAK)[starts]
    return np.insert(ids, np.flatnonzero(np.diff(breaks)) + 1, np.uint64(0))


class FrequentMap:
    """A bit for each hash of something frequent, in a map of fixed size."""

    def __init__(self, frequent: DataFrame, key: Column):
        slot = key.bitwiseAND(F.lit((1 << MAP_BITS) - 1)) + 1
        parts = (frequent.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
        bits = np.zeros((1 << MAP_BITS) // 8, np.uint8)
        for row in parts:
            start = (row.part - 1) * len(row.bits)
            bits[start:start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
        self.bits = frequent.sparkSession.sparkContext.broadcast(bits)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        slots = keys & np.uint64((1 << MAP_BITS) - 1)
        return (self.bits.value[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def count_words(texts: DataFrame) -> DataFrame:
    """``lang``, ``word``, its ``id`` and count ``n`` in (lang, text)."""
    def count(batches):
        for lang, data, starts, ends, ids in _shards(batches):
            found, first, n = np.unique(ids, return_index=True, return_counts=True)
            words = [data[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words)), pa.array(words), _signed(found), pa.array(n)],
                                             ["lang", "word", "id", "n"])

    return texts.mapInArrow(count, "lang string, word string, id long, n long").groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))


def count_phrases(texts: DataFrame, length: int, words: FrequentMap, pairs: FrequentMap | None = None) -> DataFrame:
    """Counts ``n`` of the phrases of ``length`` frequent words, as ids ``w1``, ``w2``, ..."""
    names = [f"w{i + 1}" for i in range(length)]

    def count(batches):
        for _, data, starts, _, ids in _shards(batches):
            ids = _pieces(data, starts, np.where(words.holds(ids), ids, np.uint64(0)))
            phrases, n = shard_phrases(ids, length, pairs and (lambda a, b: pairs.holds(pair_keys(a, b))))
            yield pa.RecordBatch.from_arrays([*map(_signed, phrases), pa.array(n)], [*names, "n"])

    schema = ", ".join(f"{name} long" for name in [*names, "n"])
    return texts.mapInArrow(count, schema).groupBy(*names).agg(F.sum("n").alias("n"))


def _pair_key(first: str, second: str) -> Column:
    """What tells pairs apart in the map of frequent pairs; ``pair_keys`` gives the same in a task."""
    def unsigned(values):
        return values.to_numpy().view(np.uint64)

    @F.pandas_udf("long")
    def key(a, b):
        return pd.Series(pair_keys(unsigned(a), unsigned(b)).view(np.int64))

    return key(first, second)


def _score(both: str, left: str, right: str) -> Column:
    """floor(1000000 * both ** 2 / (left * right)), exact beyond 64 bits."""
    wide = [F.col(c).cast("decimal(15,0)") for c in (both, left, right)]
    return F.call_function("div", wide[0] * wide[0] * F.lit(1_000_000).cast("decimal(7,0)"), wide[1] * wide[2])


def find_phrases(df: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, inside_percent: int = 50,
                 most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of two or three words in each language, best first by ``rank``.

    Letters A to Z are lower-cased; phrases don't cross ``.,;:!?`` or line ends.
    A phrase occurs ``a`` >= ``least`` times. Of its cuts in two, the one that
    scores lowest counts, with ``l`` and ``r`` occurrences of the two parts;
    ``n`` is the number of words in the language. A phrase is left out if a
    longer one around it reaches ``inside_percent`` of its count. Null texts are
    empty, and a null language is ``und``. Repeated rows count each; ties go to
    the more frequent phrase, then by its bytes. No rows give no phrases.
    """
    texts = df.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                      F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    counted = count_words(texts).checkpoint()
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    words = counted.where(F.col("n") >= least)
    frequent = FrequentMap(words, F.col("id"))
    pairs = count_phrases(texts, 2, frequent).where(F.col("n") >= least).checkpoint()
    triples = count_phrases(texts, 3, frequent, FrequentMap(pairs, _pair_key("w1", "w2"))).where(F.col("n") >= least).checkpoint()

    def word(i: int) -> DataFrame:
        return words.select(F.col("id").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("n").alias(f"n{i}"),
                            *([F.col("lang")] if i == 1 else []))

    around = (triples.select("w1", "w2", "n").unionByName(triples.select(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "n"))
              .groupBy("w1", "w2").agg(F.max("n").alias("around")))
    two = (pairs.withColumnRenamed("n", "a").join(around, ["w1", "w2"], "left")
           .where(F.coalesce(100 * F.col("around") < inside_percent * F.col("a"), F.lit(True)))
           .join(word(1), "w1").join(word(2), "w2")
           .select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", F.col("n1").alias("l"), F.col("n2").alias("r"),
                   _score("a", "n1", "n2").alias("score")))
    three = (triples.withColumnRenamed("n", "a")
             .join(pairs.select("w1", "w2", F.col("n").alias("n12")), ["w1", "w2"])
             .join(pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("n").alias("n23")), ["w2", "w3"])
             .join(word(1), "w1").join(word(2), "w2").join(word(3), "w3")
             .withColumn("cut", F.least(F.struct(_score("a", "n1", "n23").alias("score"), F.lit(1).alias("k"), F.col("n1").alias("l"), F.col("n23").alias("r")),
                                        F.struct(_score("a", "n12", "n3").alias("score"), F.lit(2).alias("k"), F.col("n12").alias("l"), F.col("n3").alias("r"))))
             .select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", "cut.l", "cut.r", "cut.score"))
    best = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # The best of each slice of a language first, so that a large language doesn't land in one task.
    sliced = (two.unionByName(three).withColumn("slice", F.pmod(F.hash("phrase"), F.lit(64)))
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*best))).where(F.col("rank") <= most))
    return (sliced.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= most)
            .join(F.broadcast(totals) if totals.limit(10_001).count() <= 10_000 else totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
