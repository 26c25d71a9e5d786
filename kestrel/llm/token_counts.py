"""Token counts per text from a two-tier look-up, without moving any words.

The lengths (in tokens) of the corpus's frequent words are worked out once and
broadcast as a compact table. Each worker looks words up there first, then in
its own memory of rarer words, and asks the tokenizer only for the rest. The
counts are exact whatever the table holds; it only saves time.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.columns import with_arrow_columns
from kestrel.llm.word_tokens import WordTokens, split_words, worker_words


def frequent_words(df: DataFrame, text: str = "text", size: int = 20_000) -> list[str]:
    """About the ``size`` most frequent words of all texts.

    A task counts its own words and keeps its ``size`` most frequent ones;
    only these summaries are added up across tasks.
    """
    def count(batches):
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                counts.update(split_words(value.encode()))
                if len(counts) > 4 * size:
                    counts = Counter(dict(counts.most_common(2 * size)))
        top = counts.most_common(size)
        yield pa.RecordBatch.from_pydict({"word": [w.decode() for w, _ in top], "n": [n for _, n in top]},
                                         pa.schema([("word", pa.string()), ("n", pa.int64())]))

    texts = df.select(F.col(text).alias("text")).where(F.col("text").isNotNull())
    top = (texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "word").limit(size))
    return [row.word for row in top.collect()]


class WordLengths:
    """Tokens per word: a shared table of frequent words, and a worker's own memory of others."""

    def __init__(self, path: str, frequent: dict[str, int], limit: int = 350_000):
        self.tokens = worker_words(path)
        self.frequent, self.limit = frequent, limit
        self.known = dict(frequent)

    def count(self, texts: pa.Array, block_bytes: int = 1 << 22) -> np.ndarray:
        """Tokens of each text. Texts are taken in blocks of about ``block_bytes``, or one by one if longer."""
        if not len(texts):
            return np.zeros(0, np.int64)
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        blocks = np.cumsum(sizes, dtype=np.int64) // block_bytes
        starts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(texts)]
        return np.concatenate([self._count_block(texts[start:end]) for start, end in pairwise(starts)])

    def _count_block(self, texts: pa.Array) -> np.ndarray:
        """Looks each distinct part of a word up once."""
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "\n", " "), " ")
        numbered = words.flatten().dictionary_encode()
        lengths = sum(self._look_up(part.dictionary.to_pylist())[part.indices.to_numpy()]
                      for part in map(pc.dictionary_encode, self.tokens.parts_of(numbered.dictionary)))
        before = np.concatenate([[0], np.cumsum(lengths[numbered.indices.to_numpy()])])
        return np.diff(before[words.offsets.to_numpy() - words.offsets[0].as_py()])

    def _look_up(self, parts: list[str]) -> np.ndarray:
        new = [part for part in parts if part not in self.known]
        if len(self.known) + len(new) > self.limit:
            self.known = dict(self.frequent)
            new = [part for part in parts if part not in self.known]
        self.known.update(self.tokens.lengths(new))
        return np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))


@lru_cache(maxsize=1)
def worker_lengths(path: str, frequent: Broadcast) -> WordLengths:
    """A worker's look-up, kept from one task of a job to the next."""
    return WordLengths(path, frequent.value)


def count_tokens(df: DataFrame, path: str, text: str = "text", output: str = "n_tokens",
                 table_size: int = 20_000) -> DataFrame:
    """``df`` with the number of tokens of each whole text.

    ``path`` is a tokenizers file whose tokens never cross white space. Special
    strings inside a text count as the library counts them; none are added. A
    null or empty text has 0 tokens. Repeated rows are counted each. A
    ``table_size`` of 0 saves the pass that finds frequent words; workers then
    rely on their own memory.
    """
    words = pa.array(frequent_words(df, text, table_size) if table_size else [], pa.large_string())
    tokens = WordTokens(path)
    parts = {part for column in tokens.parts_of(words) for part in column.to_pylist()}
    table = df.sparkSession.sparkContext.broadcast(tokens.lengths(list(parts)))
    return with_arrow_columns(df, text, [(output, "long")],
                              lambda: lambda texts: [worker_lengths(path, table).count(texts)], rows=10_000)
