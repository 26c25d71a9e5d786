"""Folds with accumulators of their own equal a plain loop, wherever buckets are cut."""

import random

import pytest

from kestrel.operators.python_fold import running_fold
from kestrel.operators.scan import BucketSpec


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    return [(i, rng.choice(["hot", "hot", "hot", "b", None]), rng.choice([None, 1, 2, 3, 50])) for i in rng.sample(range(300), 150)]


def _loop(rows, start, step, finish):
    held, out = {}, {}
    for i, key, value in sorted(rows):
        held[key] = step(held.get(key, start()), value)
        out[i] = finish(held[key])
    return out


@pytest.mark.parametrize("buckets", [BucketSpec(), BucketSpec((5, 6, 200)), 11], ids=["one", "uneven", "width"])
def test_mean_and_distinct_values(spark, rows, buckets):
    df = spark.createDataFrame(rows, "id long, key string, v int")

    def add(held, value):
        return held if value is None else (held[0] + value, held[1] + 1)

    def mean(held):
        return held[0] / held[1] if held[1] else None

    got = running_fold(df, ["key"], ["id"], "v", lambda: (0, 0), add, lambda a, b: (a[0] + b[0], a[1] + b[1]), mean, "mean", "double", buckets)
    assert {row.id: row["mean"] for row in got.collect()} == _loop(rows, lambda: (0, 0), add, mean)

    got = running_fold(df, ["key"], ["id"], "v", set, lambda s, v: s | {v}, set.union, lambda s: sorted(s, key=str), "seen", "array<int>", buckets,
                       seed=lambda: {7})
    assert {row.id: row.seen for row in got.collect()} == _loop(rows, lambda: {7}, lambda s, v: s | {v}, lambda s: sorted(s, key=str))
    assert got.columns == ["id", "key", "v", "seen"]


def test_without_keys_or_rows(spark, rows):
    df = spark.createDataFrame(rows, "id long, key string, v int")
    text = running_fold(df, [], ["id"], "key", str, lambda s, k: s + (k or "-")[0], str.__add__, str, "said", "string", 40)
    want = "".join((key or "-")[0] for _, key, _ in sorted(rows))
    assert max((row.said for row in text.collect()), key=len) == want
    assert running_fold(df.limit(0), [], ["id"], "key", str, str.__add__, str.__add__, str, "said", "string", 40).collect() == []
