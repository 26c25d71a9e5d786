"""Quality rules on lines: a conditional random field marks each line as content or boilerplate.

Neighbouring lines tend to be of one kind, so lines are labelled together:
each line's features speak for a kind, each pair of neighbours for staying or
changing, and Viterbi decoding finds the best sequence for the whole text. The
share of words in content lines decides whether a text is kept. Texts that are
very short or repeat themselves a lot are rejected beforehand.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from kestrel.llm.columns import with_python_columns

SYMBOLS = b"#*$%&|<>"
FEATURES = ("always", "one word", "under 4 words", "over 12 words", "symbol in a tenth of words",
            "symbol in half of words", "mostly capitals", "ends a sentence", "words repeat", "one word again and again",
            "digits in half of words", "seen before", "under 3 letters a word", "over 12 letters a word")


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words that stand in some run of ``window`` words which the text holds twice or more."""
    runs = list(zip(*(words[i:] for i in range(window))))
    if len(set(runs)) == len(runs):
        return 0
    counts, covered, end = Counter(runs), 0, 0
    for start, run in enumerate(runs):
        if counts[run] > 1:
            covered += start + window - max(start, end)
            end = start + window
    return covered


def line_features(line: bytes, words: list[bytes], again: bool) -> list[bool]:
    """One truth value for each of ``FEATURES``."""
    n, distinct = len(words), len(set(words))
    marked = sum(1 for word in words if word.translate(None, SYMBOLS) != word) if line.translate(None, SYMBOLS) != line else 0
    letters = len(line) - n
    capitals = sum(map(bytes.isupper, words))
    digits = sum(map(bytes.isdigit, words))
    return [True, n == 1, n < 4, n > 12, 10 * marked > n, 2 * marked > n, 2 * capitals > n,
            words[-1].rstrip(b"\"')")[-1:] in (b".", b"!", b"?"), n > 5 and 3 * distinct < 2 * n, n > 5 and 5 * distinct < n,
            2 * digits > n, again, letters < 3 * n, letters > 12 * n]


@dataclass
class LineField:
    """A linear-chain conditional random field over two kinds of lines: 0 boilerplate, 1 content.

    ``weights`` has a row per feature and a column per kind, ``changes`` the
    weight of each kind after each kind.
    """

    weights: np.ndarray
    changes: np.ndarray

    def decode(self, features: np.ndarray) -> list[int]:
        """The likeliest kinds of a text's lines, by Viterbi's algorithm."""
        scores = (features @ self.weights).tolist()
        if not scores:
            return []
        (stay0, to1), (to0, stay1) = self.changes.tolist()
        best0, best1 = scores[0]
        back = []
        for own0, own1 in scores[1:]:
            from0 = (0 if best0 + stay0 >= best1 + to0 else 1, 0 if best0 + to1 > best1 + stay1 else 1)
            best0, best1 = own0 + max(best0 + stay0, best1 + to0), own1 + max(best0 + to1, best1 + stay1)
            back.append(from0)
        kinds = [int(best1 >= best0)]
        for step in reversed(back):
            kinds.append(step[kinds[-1]])
        return kinds[::-1]


def fit_line_field(texts: list[np.ndarray], kinds: list[np.ndarray], steps: int = 80, piece: int = 32,
                   penalty: float = 1e-3) -> LineField:
    """Weights that make the given kinds likeliest, by gradient ascent on the log-likelihood.

    For fitting, long texts are cut into pieces of ``piece`` lines.
    """
    cut = [(x[i:i + piece], k[i:i + piece]) for x, k in zip(texts, kinds, strict=True) for i in range(0, len(k), piece)]
    longest, n = max(len(k) for _, k in cut), len(cut)
    x, y, there = np.zeros((n, longest, len(FEATURES))), np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for i, (features, own) in enumerate(cut):
        x[i, :len(own)], y[i, :len(own)], there[i, :len(own)] = features, own, True
    given = np.eye(2)[y] * there[..., None]
    pairs = there[:, 1:] & there[:, :-1]
    given_changes = np.einsum("ntj,ntk->jk", given[:, :-1], given[:, 1:])
    weights, changes, lines = np.zeros((len(FEATURES), 2)), np.zeros((2, 2)), there.sum()
    speed = [np.zeros_like(weights), np.zeros_like(changes)]
    for _ in range(steps):
        own = x @ weights
        ahead, behind = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
        ahead[:, 0] = own[:, 0]
        for t in range(1, longest):
            ahead[:, t] = own[:, t] + np.logaddexp(*(ahead[:, t - 1, j, None] + changes[j] for j in (0, 1)))
        for t in range(longest - 2, -1, -1):
            after = np.logaddexp(*(changes[:, k] + (own[:, t + 1, k] + behind[:, t + 1, k])[:, None] for k in (0, 1)))
            behind[:, t] = np.where(pairs[:, t, None], after, 0)
        both = ahead + behind
        total = np.logaddexp(both[..., 0], both[..., 1])
        likely = np.exp(both - total[..., None]) * there[..., None]
        joint = np.exp(ahead[:, :-1, :, None] + changes + (own + behind)[:, 1:, None, :] - total[:, 1:, None, None])
        slopes = (np.einsum("ntf,ntk->fk", x, given - likely) / lines - penalty * weights,
                  (given_changes - (joint * pairs[..., None, None]).sum(axis=(0, 1))) / lines - penalty * changes)
        for value, slope, fast in zip((weights, changes), slopes, speed, strict=True):
            fast *= 0.9
            fast += slope
            value += fast
    return LineField(weights, changes)


def text_lines(text: str | None) -> tuple[np.ndarray, list[int], int]:
    """Features and numbers of words of the lines that have words; how many of them repeat an earlier line."""
    features, sizes, seen, again = [], [], set(), 0
    for line in (text or "").encode().split(b"\n"):
        words = line.split()
        if words:
            features.append(line_features(line, words, line in seen))
            again += line in seen
            seen.add(line)
            sizes.append(len(words))
    return np.array(features, float).reshape(-1, len(FEATURES)), sizes, again


def learn_line_field(sample: DataFrame, text: str = "text", label: str = "quality") -> LineField:
    """A field fitted on a bounded sample of texts labelled 1 (good) or 0 (poor).

    Only whole texts are labelled. At first, each line counts as its text does.
    Lines of poor texts that then look like content by themselves count as
    content in a second fit.
    """
    packed = with_python_columns(sample.select(text, label), text, [("features", "binary")], lambda: lambda texts: [
        [text_lines(value)[0].astype(np.uint8).tobytes() for value in texts]]).select("features", label).collect()
    rows = [(np.frombuffer(row[0], np.uint8).reshape(-1, len(FEATURES)), row[1]) for row in packed if row[0]]
    if not rows:
        return LineField(np.zeros((len(FEATURES), 2)), np.zeros((2, 2)))
    texts = [features for features, _ in rows]
    first = fit_line_field(texts, [np.full(len(features), own) for features, own in rows])
    alone = first.weights[:, 1] - first.weights[:, 0]
    return fit_line_field(texts, [np.full(len(f), 1) if own else (f @ alone > 0).astype(int) for f, own in rows])


def apply_line_rules(df: DataFrame, field: LineField, text: str = "text", least_words: int = 10,
                     most_repeated: int = 20, least_content: float = 0.5) -> DataFrame:
    """``df`` with line and word statistics of each whole text, and whether to keep it.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    (fewer than ``least_words`` words, or more than ``most_repeated`` percent of them in
    repeated runs of five), content_share (share of words in lines that the
    field marks as content) and kept. A null or empty text has no words and is
    not kept.
    """
    def one(value):
        data = (value or "").encode()
        words = data.split()
        features, sizes, again = text_lines(value)
        repeated = repeated_words(words)
        failed = len(words) < least_words or 100 * repeated > most_repeated * len(words)
        content = sum(size for size, kind in zip(sizes, field.decode(features), strict=True) if kind)
        share = content / len(words) if words else 0.0
        return (len(words), len(b"".join(words).decode()), len(data) - len(data.translate(None, SYMBOLS)), again, repeated,
                failed, share, not failed and share >= least_content)

    return with_python_columns(df, text, [
        ("n_words", "long"), ("word_chars", "long"), ("n_symbols", "long"), ("n_dup_lines", "long"),
        ("n_repeat_words", "long"), ("base_failed", "boolean"), ("content_share", "double"), ("kept", "boolean"),
    ], lambda: lambda texts: list(zip(*map(one, texts), strict=True)))
