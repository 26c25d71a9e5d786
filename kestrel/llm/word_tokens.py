"""Token ids of single words, as the tokenizer library gives them.

For a tokenizer that drops white space and never merges across it, the tokens
of a text are those of its words, one after the other. Words recur, so a
worker remembers what the library said about each and asks only for new ones.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts that show whether words can be encoded one by one.
PROBES = ("one two", "One,\n'two' ", "a  b\nc 1 2", "é\u0301 \u0301e x<|y")
#: Marks that may follow a word; the tokenizer sets them apart from its letters.
MARKS = ".,;:!?#$%&*|"
#: In lower case this letter ends in a combining dot, which the tokenizer joins with a mark after it.
DOTTED = "\u0130"


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """File ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_words(text: bytes) -> list[bytes]:
    """Pieces between spaces and line ends; other white space stays inside."""
    return text.replace(b"\n", b" ").split(b" ")


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer of a file that every executor can read.

    Raises ValueError where words can't be encoded one by one.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for text in PROBES:
        words = [w.decode() for w in split_words(text.encode())]
        apart = [i for w in tokenizer.encode_batch(words, add_special_tokens=False) for i in w.ids]
        if apart != tokenizer.encode(text, add_special_tokens=False).ids:
            raise ValueError(f"{path}: tokens depend on the white space around words")
    return tokenizer


@lru_cache(maxsize=2)
def token_strings(path: str) -> list[str]:
    """The string of each id; empty where an id has none."""
    tokenizer = load_tokenizer(path)
    return [tokenizer.id_to_token(i) or "" for i in range(max(tokenizer.get_vocab().values()) + 1)]


def packed(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokens:
    """Token ids by word, packed as little-endian unsigned 32-bit integers.

    A new word is taken apart into its letters and the marks after them, in
    lower case where the tokenizer ignores case, since these parts recur far
    more often than whole words do.
    """

    def __init__(self, path: str, limit: int = 200_000):
        self.tokenizer = load_tokenizer(path)
        self.limit = limit
        self.ids: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}
        same = self._library(["Word,", "word", ",", "Été!!", "Été", "!!"])
        self.splits = same[0] == same[1] + same[2] and same[3] == same[4] + same[5]
        self.plain = self.splits and self._model("wordly") == self._library(["wordly"])[0]
        end = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        #: Whether each id closes a run of letters, where the tokenizer tells.
        self.closing = np.array([token.endswith(end) for token in token_strings(path)]) if end else None

    def _library(self, words: list[str]) -> list[bytes]:
        return [packed(e.ids)
                for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]

    def _model(self, word: str) -> bytes:
        return packed([token.id for token in self.tokenizer.model.tokenize(word)])

    def _take_apart(self, word: str) -> tuple[str, str]:
        letters = word.rstrip(MARKS)
        if not self.splits or not letters.isalpha() or letters.endswith(DOTTED):
            return word, ""
        return letters.lower() if letters.isascii() else letters, word[len(letters):]

    def parts_of(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The letters of each word, or the whole word if it has others inside, and the marks after the letters."""
        letters = pc.ascii_rtrim(words, characters=MARKS)
        whole = pc.and_not(pc.utf8_is_alpha(letters), pc.ends_with(letters, DOTTED)) if self.splits else pa.scalar(False)
        return (pc.if_else(whole, pc.ascii_lower(letters), words),
                pc.if_else(whole, pc.replace_substring_regex(words, f"(?s)^.*[^{MARKS}]", ""), ""))

    def lengths(self, parts: list[str]) -> dict[str, int]:
        """Number of ids of each part. Nothing is remembered."""
        plain = {part for part in parts if self.plain and part.isascii() and part.isalpha() and part.islower()}
        found = {part: len(self.tokenizer.model.tokenize(part)) for part in plain}
        letters = [part for part in parts if part not in plain and part.isalpha()]
        if letters and self.closing is not None:
            ids = self.tokenizer.encode(" ".join(letters), add_special_tokens=False).ids
            ends = np.flatnonzero(self.closing[ids])
            if len(ends) == len(letters):  # else some letters are tokens apart, such as a capital I with a dot
                found.update(zip(letters, np.diff(ends, prepend=-1).tolist(), strict=True))
        other = [part for part in parts if part not in found]
        found.update((part, len(ids) // 4) for part, ids in zip(other, self._library(other), strict=True))
        return found

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, remembering only its parts."""
        apart = [self._take_apart(word.decode()) for word in words]
        new = {part for pair in apart for part in pair}.difference(self.parts)
        if len(self.parts) + len(new) > self.limit:
            self.parts = {}
            new = {part for pair in apart for part in pair}
        plain = {part for part in new if self.plain and part.isascii() and part.isalpha() and part.islower()}
        self.parts.update((part, self._model(part)) for part in plain)
        other = list(new - plain)
        self.parts.update(zip(other, self._library(other), strict=True))
        return [self.parts[letters] + self.parts[marks] for letters, marks in apart]

    def learn(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """The memory of whole words, now with all of ``words``; it starts afresh beyond ``limit``."""
        words = set(words)
        new = list(words.difference(self.ids))
        if len(self.ids) + len(new) > self.limit:
            self.ids, new = {}, list(words)
        self.ids.update(zip(new, self.encode(new), strict=True))
        return self.ids


@lru_cache(maxsize=1)
def worker_words(path: str) -> WordTokens:
    """A worker's memory of words, shared by all that it runs."""
    return WordTokens(path)
