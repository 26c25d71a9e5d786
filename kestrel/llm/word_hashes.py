"""Words of many texts at once, as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Classes of bytes: part of a word, between words, and between pieces that no phrase crosses.
WORD, SPACE, BREAK = 0, 1, 2
BYTES_AT_ONCE = 1 << 22


def byte_classes(spaces: bytes, breaks: bytes = b"") -> np.ndarray:
    """The class of each byte value; all that are not named belong to words."""
    classes = np.full(256, WORD, np.uint8)
    classes[list(spaces)] = SPACE
    classes[list(breaks)] = BREAK
    return classes


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values spread evenly, each to another one."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words."""
    total = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for i in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(total)]
    return mixed(total)


def find_words(data: bytes, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word in ``data``, worked out a few megabytes at a time."""
    values, at, found = np.frombuffer(data, np.uint8), 0, []
    while at < len(values):
        end = min(at + BYTES_AT_ONCE, len(values))
        while end < len(values) and classes[values[end]] == WORD:
            end += 1  # a word is never cut
        found.append([part + at if i < 2 else part for i, part in enumerate(_words_of(values[at:end], classes))])
        at = end
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def _words_of(values: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = classes[values] == WORD
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    places = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(lengths.max(), 0xD1342543DE82EF95, np.uint64))
    sums = np.add.reduceat((values[inside].astype(np.uint64) + np.uint64(1)) * powers[places], first)
    return starts, ends, mixed(sums)


def joined(texts: Sequence[bytes | None]) -> tuple[bytes, np.ndarray]:
    """All texts with a line end after each, and where each begins."""
    data = b"\n".join([text or b"" for text in texts] + [b""])
    return data, np.cumsum([0] + [len(text or b"") + 1 for text in texts])[:-1]


def blocks(batches: Iterator[pa.RecordBatch], text: int, most_bytes: int) -> Iterator[list[pa.RecordBatch]]:
    """Slices of ``batches`` that hold about ``most_bytes`` of text together; a longer text stands with few others."""
    held, size = [], 0
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
        start = 0
        for end in range(1, batch.num_rows + 1):
            size += lengths[end - 1]
            if size >= most_bytes:
                held.append(batch.slice(start, end - start))
                yield held
                held, size, start = [], 0, end
        if start < batch.num_rows:
            held.append(batch.slice(start))
    if held:
        yield held
