"""Operators on small hand-built inputs, with odd rows, against brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from kestrel.functions.parsing import has_fields, nth_field, parse_datetime, parse_decimal, parse_int, parse_long
from kestrel.functions.tokens import explode_tokens, split_tokens
from kestrel.operators.count_windows import count_windows
from kestrel.operators.routing import select_tags, tag_rows, union_all
from kestrel.operators.running import running_aggregate
from kestrel.operators.scan import keyed_scan, running_count, running_first, running_max, running_min, running_sum
from kestrel.operators.windows import window_pairs, with_watermark_ms


def java_split(line, delim=" "):
    """What String.split on one character gives: trailing empty tokens dropped."""
    if line is None:
        return []
    if line == "":
        return [""]
    parts = line.split(delim)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


TOKEN_LINES = ["a b a", "b  c ", "", "error1 a", " a", "   ", None, "\tx,y", "ß  ", "a"]


@pytest.mark.parametrize("delim", [" ", ","])
def test_tokens_match_java_split(spark, delim):
    rows = [(i, line) for i, line in enumerate(TOKEN_LINES + ["a,,b,,", ",,", "p,c,12,gift"])]
    df = spark.createDataFrame(rows, "line_id long, line string")
    got = sorted(tuple(r) for r in explode_tokens(df, delimiter=delim).collect())
    expected = sorted((i, pos, w) for i, line in rows for pos, w in enumerate(java_split(line, delim)))
    assert got == expected


def test_token_fixture_counts(spark):
    df = spark.createDataFrame([(0, "a b a"), (1, "b  c "), (2, ""), (3, "error1 a")], "line_id long, line string")
    tokens = explode_tokens(df)
    each = keyed_scan(tokens, ["word"], ["line_id", "pos"], [running_count("count")], width=1)
    got = [(r.word, r["count"]) for r in each.orderBy("line_id", "pos").collect()]
    assert got == [("a", 1), ("b", 1), ("a", 2), ("b", 2), ("", 1), ("c", 1), ("", 2), ("error1", 1), ("a", 3)]
    fold = running_aggregate(tokens, ["word"], ["line_id", "pos"], [running_count("count", seed=100)], emit="final")
    assert dict((r.word, r["count"]) for r in fold.collect()) == {"a": 103, "b": 102, "": 102, "c": 101, "error1": 101}


def test_parsers(spark):
    # Made-up raw lines covering valid and malformed shapes.
    rows = [("+7",), (" 7",), ("7 ",), ("7.5",), ("2147483648",), ("-2147483648",), ("٣",), ("",), (None,),
            ("7\n",), ("007",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(parse_int("s")).collect()]
    assert got == [7, None, None, None, None, -2147483648, None, None, None, None, 7]
    money = spark.createDataFrame([("1e3",), (" 12.5",), ("n/a",), ("-3",), ("",)], "s string")
    assert [r[0] for r in money.select(parse_decimal(F.trim("s"))).collect()] == [1000.0, 12.5, None, -3.0, None]
    stamps = spark.createDataFrame([("2031-03-02 08:00:03",), ("2031-02-30 08:00:00",), ("2031-03-02 8:00:00",),
                                    ("2031/03/02 08:00:00",), ("2031-03-02T08:00:00",), ("2031-03-02 24:00:00",),
                                    ("2031-03-02 08:00:60",), ("2031-03-02 08:60:00",)],
                                   "s string")
    got = [r[0] for r in stamps.select(parse_datetime("s")).collect()]
    assert got[0] == dt.datetime(2031, 3, 2, 8, 0, 3) and got[1:] == [None] * 7
    ticks = spark.createDataFrame([("5,a",), ("5,a,b",), ("5,",), ("5,,x",), (" 5,a",), ("5.0,a",), ("x,a",), (",,",)],
                                  "s string")
    out = ticks.select(has_fields("s", 2).alias("ok"), parse_long(nth_field("s", 1)).alias("ms"),
                       nth_field("s", 2).alias("w")).collect()
    valid = [(r.ms, r.w) for r in out if r.ok and r.ms is not None]
    assert valid == [(5, "a"), (5, "a"), (5, "")]
    assert parse_long(F.lit("9" * 20)) is not None


def _running_brute(rows, key, fn):
    state, out = {}, {}
    for r in sorted(rows, key=lambda r: r["id"]):
        k = r[key]
        state[k] = fn(state.get(k), r)
        out[r["id"]] = state[k]
    return out


@pytest.mark.parametrize("width", [1, 3, 7, 1000])
def test_keyed_scan_matches_brute_force(spark, width):
    rnd = random.Random(width)
    rows = [{"id": i, "k": rnd.choice(["hot"] * 6 + ["a", "b", "c"]), "v": rnd.randint(-5, 9)} for i in range(200)]
    rows += [dict(r) for r in rows[::17]]  # exact copies, as redeliveries
    df = spark.createDataFrame(rows, "id long, k string, v long")
    out = keyed_scan(df, ["k"], ["id"], [
        running_sum("v", "s"), running_count("n"), running_max("v", "hi"), running_min("v", "lo"),
        running_first("v", "first", ["id"]), running_max(F.struct("v", "id"), "best"),
        running_max("v", "before", inclusive=False)], width)
    got = {r.id: r for r in out.collect()}
    uniq = list({r["id"]: r for r in rows}.values())
    assert len(got) == len(uniq)
    exp_s = _running_brute(uniq, "k", lambda a, r: (a or 0) + r["v"])
    exp_hi = _running_brute(uniq, "k", lambda a, r: r["v"] if a is None else max(a, r["v"]))
    exp_lo = _running_brute(uniq, "k", lambda a, r: r["v"] if a is None else min(a, r["v"]))
    exp_n = _running_brute(uniq, "k", lambda a, r: (a or 0) + 1)
    exp_first = _running_brute(uniq, "k", lambda a, r: r["v"] if a is None else a)
    exp_best = _running_brute(uniq, "k", lambda a, r: (r["v"], r["id"]) if a is None else max(a, (r["v"], r["id"])))
    for i, r in got.items():
        assert (r.s, r.n, r.hi, r.lo, r.first) == (exp_s[i], exp_n[i], exp_hi[i], exp_lo[i], exp_first[i])
        assert (r.best.v, r.best.id) == exp_best[i]
        prev = [u["v"] for u in uniq if u["k"] == r.k and u["id"] < i]
        assert r.before == (max(prev) if prev else None)


def test_max_by_min_by_ties(spark):
    rows = [(0, "c1", 10), (1, "c2", 30), (2, "c3", 30), (3, "c4", 5)]
    df = spark.createDataFrame(rows, "seq long, city string, amount int").withColumn("p", F.lit("p"))
    out = keyed_scan(df, ["p"], ["seq"], [
        running_max(F.struct("amount", "seq", "city"), "last_tie"),
        running_max(F.struct("amount", (-F.col("seq")).alias("neg"), "city"), "first_tie"),
        running_min(F.struct("amount", "seq", "city"), "min_by"),
        running_max("amount", "mx"), running_first("city", "c", ["seq"])], width=2)
    got = [(r.last_tie.city, r.first_tie.city, r.min_by.city, r.c, r.mx) for r in out.orderBy("seq").collect()]
    assert got == [("c1", "c1", "c1", "c1", 10), ("c2", "c2", "c1", "c1", 30),
                   ("c3", "c2", "c1", "c1", 30), ("c3", "c2", "c4", "c1", 30)]


def _sessions_brute(rows, gap):
    out = []
    by_key = {}
    for k, t in rows:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > gap:
                out.append((k, start, prev + gap, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((k, start, prev + gap, n))
    return sorted(out)


def F_us(ts):
    delta = ts - dt.datetime(1970, 1, 1)
    return delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds


def test_count_windows(spark):
    nums = spark.createDataFrame([(i, i) for i in range(1, 13)], "id long, n long")
    out = count_windows(nums, [], "id", 5, 4, {"total": F.sum("n")})
    assert sorted((r.window_index, r.total) for r in out.collect()) == [(0, 15), (1, 40)]
    words = spark.createDataFrame([(i, "a") for i in range(11)] + [(100 + i, "b") for i in range(4)],
                                  "id long, w string")
    out = count_windows(words, ["w"], "id", 5, 3, {"total": F.count(F.lit(1))})
    assert sorted((r.w, r.window_index, r.total) for r in out.collect()) == [("a", 0, 5), ("a", 1, 5)]


def test_late_rule_fixture(spark):
    # Arrival order 1000, 6000, 2000, 6999, 3000, 12000: only 3000 is late for a 2 s delay.
    rows = [(i, ms) for i, ms in enumerate([1000, 6000, 2000, 6999, 3000, 12000])]
    df = spark.createDataFrame(rows, "seq long, ms long")
    pairs = window_pairs(with_watermark_ms(df, "seq", "ms", 2000, width=2), "ms", 5000)
    assert [r.ms for r in pairs.filter("is_late").collect()] == [3000]
    sliding = window_pairs(with_watermark_ms(df, "seq", "ms", 0, width=2), "ms", 10000, 5000)
    assert sliding.count() == 12


def test_routing(spark):
    nums = spark.createDataFrame([(i,) for i in range(1, 11)], "n long")
    tagged = tag_rows(nums, {"even": F.col("n") % 2 == 0, "odd": F.col("n") % 2 != 0, "all": F.lit(True)})
    assert sorted(r.n for r in select_tags(tagged, ["even"]).collect()) == [2, 4, 6, 8, 10]
    assert select_tags(tagged, ["even", "odd", "all"]).count() == 10
    a = spark.createDataFrame([(1,), (2,)], "n long")
    b = spark.createDataFrame([(2,)], "n long")
    assert sorted(r.n for r in union_all(a, b).collect()) == [1, 2, 2]
    with pytest.raises(ValueError):
        union_all(a, spark.createDataFrame([("x",)], "n string"))


def test_split_tokens_is_column(spark):
    df = spark.createDataFrame([("a  b ",)], "line string")
    assert df.select(split_tokens("line")).first()[0] == ["a", "", "b"]


@pytest.mark.parametrize("width", [1, 4, 1000])
def test_python_running_reduce(spark, width):
    import numpy as np

    from kestrel.operators.python_reduce import running_reduce

    rnd = random.Random(3)
    rows = [(i, rnd.choice(["hot", "hot", "a"]), rnd.randint(1, 9)) for i in range(120)]
    rows += rows[::11]  # exact copies, as redeliveries
    df = spark.createDataFrame(rows, "id long, k string, v long")
    out = running_reduce(df, ["k"], ["id"], "v", np.add, "total", width)
    got = {r.id: r.total for r in out.collect()}
    uniq = sorted(set(rows))
    exp, acc = {}, {}
    for i, k, v in uniq:
        acc[k] = acc.get(k, 0) + v
        exp[i] = acc[k]
    assert got == exp
    mx = running_reduce(df, [], ["id"], "v", np.maximum, "hi", width)
    best, exp_hi = 0, {}
    for i, _, v in uniq:
        best = max(best, v)
        exp_hi[i] = best
    assert {r.id: r.hi for r in mx.collect()} == exp_hi


def test_hot_key_is_spread_over_buckets(spark):
    from kestrel.operators.scan import BUCKET, bucket_of, choose_buckets

    # One key holds every row: the scan must still cut it into several buckets.
    df = spark.range(0, 200_000).withColumnRenamed("id", "seq").withColumn("k", F.lit("hot"))
    spec = choose_buckets(df, "seq", target_rows=50_000)
    sizes = [r["count"] for r in df.withColumn(BUCKET, bucket_of("seq", spec)).groupBy(BUCKET).count().collect()]
    assert len(sizes) == spec.count >= 4 and max(sizes) <= 50_000
    out = keyed_scan(df, ["k"], ["seq"], [running_count("n")], spec)
    assert out.filter(F.col("n") != F.col("seq") + 1).count() == 0


def test_buckets_hold_their_target_however_values_bunch(spark):
    from kestrel.operators.scan import bucket_of, choose_buckets

    even = spark.range(2_000_000).select(F.col("id").alias("t"))
    burst = spark.range(1_000_000).select(F.when(F.col("id") % 10 > 0, F.col("id") + 10**12).otherwise(F.col("id") * 10**7).alias("t"))
    for df in (even, burst):
        spec = choose_buckets(df, "t", target_rows=1_000)
        sizes = df.groupBy(bucket_of("t", spec).alias("b")).count().agg(F.max("count"), F.count("*")).first()
        assert sizes[0] <= 1_000 and sizes[1] <= 4 * df.count() / 1_000
    same = spark.range(5_000).select(F.lit(7).cast("long").alias("t"))
    assert choose_buckets(same, "t", target_rows=10).count == 1 and choose_buckets(same.limit(0), "t").count == 1


def test_running_values_with_nulls_do_not_depend_on_buckets(spark):
    df = spark.createDataFrame([(1, None, 5), (2, None, None), (3, None, None), (4, None, 1), (5, "k", None), (6, "k", 2)],
                               "seq long, k string, v long")
    for width in (1, 2, 100):
        out = keyed_scan(df, ["k"], ["seq"], [running_sum("v", "total"), running_first("v", "first", ["seq"])], width, null_keys=True)
        assert [(r.total, r.first) for r in out.orderBy("seq").collect()] == [(5, 5), (5, 5), (5, 5), (6, 5), (None, None), (2, None)]


def test_tokens_property_random_lines(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from([" ", ",", "\t", "a", "B", "é", "́", "省", "\n"])
    lines_ = st.one_of(st.none(), st.text(alphabet, max_size=12))

    @settings(max_examples=5, deadline=None)
    @given(st.lists(lines_, min_size=1, max_size=40), st.sampled_from([" ", ","]))
    def check(batch, delim):
        rows = list(enumerate(batch))
        df = spark.createDataFrame(rows, "line_id long, line string")
        got = sorted(tuple(r) for r in explode_tokens(df, delimiter=delim).collect())
        expected = sorted((i, pos, w) for i, line in rows for pos, w in enumerate(java_split(line, delim)))
        assert got == expected

    check()


def test_python_reduce_keeps_large_integers(spark):
    import numpy as np

    from kestrel.operators.python_reduce import running_reduce

    df = spark.createDataFrame([(1, "k", 2**53 + 1), (2, "k", 2), (3, "j", 1)], "id long, k string, v long")
    out = running_reduce(df, ["k"], ["id"], "v", np.add, "total", 1).orderBy("id").collect()
    assert [r.total for r in out] == [2**53 + 1, 2**53 + 3, 1]


def test_epoch_beyond_timestamps_is_set_aside(spark):
    from kestrel.functions.parsing import epoch_ms_to_ts

    df = spark.createDataFrame([(-2**63,), (2**63 - 1,), (0,)], "ms long")
    assert [r.ts is None for r in df.select(epoch_ms_to_ts("ms").alias("ts")).collect()] == [True, True, False]


def test_python_reduce_with_plain_function_and_each_mode(spark):
    from kestrel.operators.python_reduce import running_reduce

    rows = [(i, "k" if i % 3 else "j", (i * 7) % 5) for i in range(30)]
    df = spark.createDataFrame(rows, "id long, k string, v long")
    out = running_reduce(df, ["k"], ["id"], "v", lambda a, b: a * 0 + max(a, b), "hi", 4)
    best, exp = {}, {}
    for i, k, v in rows:
        best[k] = max(best.get(k, v), v)
        exp[i] = best[k]
    assert {r.id: r.hi for r in out.collect()} == exp
    each = running_aggregate(df, ["k"], ["id"], [running_sum("v", "s")], emit="each", width=5)
    acc, exp_s = {}, {}
    for i, k, v in rows:
        acc[k] = acc.get(k, 0) + v
        exp_s[i] = acc[k]
    assert {r.id: r.s for r in each.collect()} == exp_s
    with pytest.raises(ValueError):
        running_aggregate(df, ["k"], ["id"], [running_sum("v", "s")], emit="sometimes")
