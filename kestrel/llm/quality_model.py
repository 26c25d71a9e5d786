"""Text quality from a factorisation machine.

A text is described by its hashed words, by statistics of its structure and by
the length that its metadata states. Besides one weight per feature, the
machine learns a short vector per feature; the product of two vectors is the
weight of that pair of features. Summed over all pairs this equals half of the
square of the vectors' sum less the sum of their squares, so a text is scored
in time linear in its features.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.names import free_name
from kestrel.llm.columns import with_python_columns

WORD_BUCKETS = 1 << 15
#: Steps of each structure statistic; each step passed is a feature.
STEPS = {
    "words": (5, 20, 100, 1000),
    "capital words": (0.05, 0.3, 0.6),
    "words with symbols": (0.02, 0.1, 0.4),
    "distinct words": (0.1, 0.3, 0.6, 0.9),
    "distinct lines": (0.3, 0.7, 0.95),
    "letters a word": (3, 5, 8, 12),
    "sentence ends a word": (0.01, 0.05, 0.15, 0.4),
    "stated length": (20, 200, 2000, 20000),
}
FEATURE_COUNT = WORD_BUCKETS + sum(map(len, STEPS.values())) + 1


def text_features(text: str | None, stated_length: float | None) -> np.ndarray:
    """Numbers of the features of a whole text: hashed distinct words first, then its structure."""
    data = (text or "").encode()
    words = data.split()
    distinct, lines = set(words), data.split(b"\n")
    n = max(1, len(words))
    values = (
        len(words), sum(map(bytes.isupper, words)) / n,
        (len(data) - len(data.translate(None, b"#*$%&|<>!"))) / n, len(distinct) / n,
        len(set(lines)) / len(lines), len(data) / n, (data.count(b".") + data.count(b"?")) / n, stated_length or 0,
    )
    own, at = [WORD_BUCKETS], WORD_BUCKETS + 1
    for value, steps in zip(values, STEPS.values(), strict=True):
        own += [at + i for i, step in enumerate(steps) if value >= step]
        at += len(steps)
    hashed = np.fromiter(map(zlib.crc32, distinct), np.uint32, len(distinct)) % WORD_BUCKETS
    return np.concatenate([np.unique(hashed), np.array(own)]).astype(np.uint32)


@dataclass
class FactorisationMachine:
    """``weights`` per feature, and a vector per feature in ``factors``."""

    weights: np.ndarray
    factors: np.ndarray

    def parts(self, features: list[np.ndarray]) -> tuple:
        """What the score of each text is made of; words share a total weight of 1, structure counts in full."""
        flat = np.concatenate(features).astype(np.int64)
        starts = np.cumsum([0] + [len(f) for f in features[:-1]])
        owner = np.repeat(np.arange(len(features)), [len(f) for f in features])
        is_word = flat < WORD_BUCKETS
        word_count = np.bincount(owner, is_word, len(features))
        x = np.where(is_word, 1 / np.sqrt(np.maximum(word_count, 1))[owner], 1.0).astype(np.float32)
        scaled = self.factors[flat] * x[:, None]
        sums = np.add.reduceat(scaled, starts)
        pairs = (sums ** 2 - np.add.reduceat(scaled ** 2, starts)).sum(axis=1) / 2
        return flat, owner, x, scaled, sums, np.add.reduceat(self.weights[flat] * x, starts) + pairs

    def scores(self, features: list[np.ndarray]) -> np.ndarray:
        """For each text, how likely it is good, from 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(self.parts(features)[-1].astype(float), -30, 30)))


def fit_machine(features: list[np.ndarray], good: np.ndarray, rank: int = 4, passes: int = 8, batch: int = 256,
                rate: float = 0.1, penalty: float = 1e-4, seed: int = 3) -> FactorisationMachine:
    """A machine fitted to texts that are ``good`` (1) or not (0), by AdaGrad on the log loss."""
    rng = np.random.default_rng(seed)
    machine = FactorisationMachine(np.zeros(FEATURE_COUNT, np.float32),
                                   rng.normal(0, 0.01, (FEATURE_COUNT, rank)).astype(np.float32))
    seen_w, seen_v = np.full(FEATURE_COUNT, 1e-6), np.full((FEATURE_COUNT, rank), 1e-6)
    for _ in range(passes):
        order = rng.permutation(len(features))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            flat, owner, x, scaled, sums, total = machine.parts([features[i] for i in chosen])
            error = (1 / (1 + np.exp(-np.clip(total.astype(float), -30, 30))) - good[chosen]) / len(chosen)
            pull = error[owner] * x
            slope = np.bincount(flat, pull, FEATURE_COUNT) + penalty * machine.weights
            seen_w += slope ** 2
            machine.weights -= (rate * slope / np.sqrt(seen_w)).astype(np.float32)
            around = pull[:, None] * (sums[owner] - scaled)
            slope = np.stack([np.bincount(flat, column, FEATURE_COUNT) for column in around.T], axis=1)
            slope += penalty * machine.factors
            seen_v += slope ** 2
            machine.factors -= (rate * slope / np.sqrt(seen_v)).astype(np.float32)
    return machine


def _described(text: str, stated_length: str | None) -> Column:
    """The text and its stated length together."""
    length = F.col(stated_length).cast("double") if stated_length else F.lit(None).cast("double")
    return F.struct(F.col(text).alias("text"), length.alias("length"))


def learn_quality(sample: DataFrame, text: str = "text", label: str = "quality",
                  stated_length: str | None = "n_chars") -> FactorisationMachine:
    """A machine fitted on a bounded sample of texts labelled 1 (good) or 0 (poor).

    Features are worked out where the texts are; only their numbers are
    gathered. Without labelled texts, every text scores 0.5.
    """
    rows = with_python_columns(
        sample.select(F.col(label).alias("label"), _described(text, stated_length).alias("described")), "described", [("features", "binary")],
        lambda: lambda values: [[text_features(v["text"], v["length"]).tobytes() for v in values]],
    ).select("features", "label").collect()
    if not rows:
        return FactorisationMachine(np.zeros(FEATURE_COUNT, np.float32), np.zeros((FEATURE_COUNT, 1), np.float32))
    return fit_machine([np.frombuffer(row[0], np.uint32) for row in rows], np.array([row[1] for row in rows], float))


def score_quality(df: DataFrame, machine: FactorisationMachine, text: str = "text",
                  stated_length: str | None = "n_chars", output: str = "score") -> DataFrame:
    """``df`` with each whole text's score from 0 to 1; higher means likelier good.

    Null and empty texts are scored by their structure alone. A missing stated
    length counts as 0.
    """
    shared = df.sparkSession.sparkContext.broadcast(machine)
    described = free_name("described", df)
    return with_python_columns(
        df.withColumn(described, _described(text, stated_length)), described, [(output, "double")],
        lambda: lambda values: [shared.value.scores([text_features(v["text"], v["length"]) for v in values])],
    ).drop(described)
