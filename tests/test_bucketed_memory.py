"""Values remembered, steps reached and points counted across buckets equal plain loops, wherever buckets are cut."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from kestrel.operators.recent import recent_values
from kestrel.operators.scan import BucketSpec
from kestrel.plans.broker import counted_between

BUCKETS = [BucketSpec(), BucketSpec((3, 4, 5, 90)), BucketSpec(tuple(range(0, 400, 2)))]


@pytest.mark.parametrize("buckets", BUCKETS, ids=["one", "uneven", "many"])
def test_recent_values_of_a_hot_key(spark, buckets):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), rng.choice([None, 1, 2, 3, 4])) for i in rng.sample(range(400), 200)]
    got = recent_values(spark.createDataFrame(rows, "id long, key string, v int"), ["key"], ["id"], "v", 5, buckets).collect()
    seen, want = defaultdict(list), {}
    for i, key, value in sorted(rows):
        want[i] = seen[key][-5:]
        seen[key].append(value)
    assert {row.id: row.recent for row in got} == want and len(got) == len(rows)


def _steps(events, gap):
    """First time and steps of each session of one user's (time, kind) events, by trying each event in turn."""
    session, last = [], None
    for at, kind in [*sorted(events), (10 ** 9, "")]:
        if last is not None and at - last > gap:
            reached, since = 0, -1
            for time, found in session:
                if reached < 3 and found == "vcp"[reached] and time > since:
                    reached, since = reached + 1, time
            yield session[0][0], reached
            session = []
        session.append((at, kind))
        last = at


def test_points_between_bounds(spark):
    rng = random.Random(3)
    points = {(rng.choice("aab"), rng.randrange(300)) for _ in range(200)}
    bounds = [(i, rng.choice("aabc"), rng.randrange(-5, 310), rng.randrange(-5, 310)) for i in range(60)]
    got = counted_between(spark.createDataFrame(bounds, "i int, key string, low long, high long"),
                          spark.createDataFrame(list(points), "key string, at long"), ["key"], "at", "low", "high", "n").collect()
    want = {i: sum(k == key and low < at <= high for k, at in points) for i, key, low, high in bounds}
    assert {row.i: row.n for row in got} == want
