"""BPE encoding and decoding of a corpus that shares passages.

A rolling hash over the last 16 bytes decides where a text is cut, so equal
passages are cut alike wherever they stand, and a worker encodes each distinct
chunk once. A cut may fall inside a word: the pieces of such a word are put
together again and re-encoded, over as many chunks as it spans. Tokens to both
sides then agree with those of the whole text, because the tokenizer starts
afresh at white space.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from kestrel.llm.columns import with_python_columns
from kestrel.llm.word_tokens import load_tokenizer, split_words, token_strings, worker_words

#: One random 32-bit number per byte value.
BYTE_HASHES = np.random.default_rng(5).integers(0, 1 << 32, 256, dtype=np.uint32)
MULTIPLIER = 0x9E3779B1


def cut_points(data: bytes, mean_bits: int = 9) -> list[int]:
    """Ends of the chunks of ``data``, on average 2 ** ``mean_bits`` bytes apart.

    Whether there is a cut after a byte depends on it and the 15 before it.
    """
    if not data:
        return []
    hashes = BYTE_HASHES[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8):
        longer = hashes.copy()
        longer[step:] += hashes[:-step] * np.uint32(pow(MULTIPLIER, step, 1 << 32))
        hashes = longer
    ends = (np.flatnonzero(hashes >> np.uint32(32 - mean_bits) == 0) + 1).tolist()
    return ends if ends and ends[-1] == len(data) else [*ends, len(data)]


class ChunkEncoder:
    """Encodes texts chunk by chunk, remembering chunks and words."""

    def __init__(self, path: str, limit: int = 20_000):
        self.words = worker_words(path)
        self.limit = limit
        self.chunks: dict[bytes, tuple[bytes, bytes | None, bytes]] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text, packed as little-endian unsigned 32-bit integers."""
        parts = []
        for text in texts:
            data, start, chunks = (text or "").encode(), 0, []
            for end in cut_points(data):
                chunks.append(data[start:end])
                start = end
            parts.append(chunks)
        self._learn(set().union(*parts))
        known = self.chunks
        joined = [self._join([known[c] for c in chunks]) for chunks in parts]
        ids = self.words.learn(word for pieces in joined for word in pieces[::2])
        for pieces in joined:
            pieces[::2] = [ids[word] for word in pieces[::2]]
        return [b"".join(pieces) for pieces in joined]

    def _learn(self, chunks: set[bytes]) -> None:
        """For each new chunk, the ids of its whole words and the cut pieces at its ends."""
        if len(self.chunks) + len(chunks) > self.limit:
            self.chunks = {}
        new = {c: split_words(c) for c in chunks.difference(self.chunks)}
        ids = self.words.learn(word for words in new.values() for word in words[1:-1])
        for chunk, words in new.items():
            inner = b"".join([ids[w] for w in words[1:-1]]) if len(words) > 1 else None
            self.chunks[chunk] = words[0], inner, words[-1]

    @staticmethod
    def _join(chunks: list[tuple[bytes, bytes | None, bytes]]) -> list[bytes]:
        """Words to re-encode and finished ids, in turns, beginning and ending with a word."""
        pieces, open_word = [], b""
        for head, inner, tail in chunks:
            if inner is None:
                open_word += head
            else:
                pieces += [open_word + head, inner]
                open_word = tail
        return [*pieces, open_word]


@lru_cache(maxsize=2)
def worker_encoder(path: str) -> ChunkEncoder:
    """A worker's encoder, kept from one task to the next."""
    return ChunkEncoder(path)


def decode_ids(packed: bytes, path: str) -> str:
    """The text of packed token ids, special tokens included, as the library decodes them."""
    ids = np.frombuffer(packed, "<u4").tolist()
    tokenizer = load_tokenizer(path)
    if tokenizer.decoder is not None:
        return tokenizer.decode(ids, skip_special_tokens=False)
    return " ".join(map(token_strings(path).__getitem__, ids))  # what the library does without a decoder


def encode_texts(df: DataFrame, path: str, text: str = "text", output: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of each whole text, packed as little-endian unsigned 32-bit integers.

    No special tokens are added, cut or padded. A null or empty text gives no ids.
    """
    return with_python_columns(df, text, [(output, "binary")],
                               lambda: lambda texts: [worker_encoder(path).encode(texts)])


def decode_texts(df: DataFrame, path: str, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """``df`` with the decoded text of packed token ids; null ids give an empty text."""
    return with_python_columns(df, ids, [(output, "string")],
                               lambda: lambda rows: [[decode_ids(row or b"", path) for row in rows]])
