"""Ordered prefix aggregates per key, split so that no key lands in one task.

A running aggregate ("the total of this key's rows up to this one") is a
window over rows ordered by a unique order column. Partitioning that window
by the key alone would send every row of a hot key to one task. Instead the
rows are cut into buckets by a range of the first order column:

1. each (key, bucket) is scanned by an ordinary window, in parallel;
2. each (key, bucket) is summarized by one row (its total, maximum, ...);
3. a window over the small summary gives, per (key, bucket), the aggregate
   of all earlier buckets of the key;
4. the local scan and the earlier-bucket prefix are combined per row.

Buckets hold about equal numbers of rows (:func:`choose_buckets`), so no task
grows with the data. Exact copies of a row (same
key and order values) are dropped inside the scan, so redelivered input
counts once without an extra shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_scan_bucket"
#: A keyless scan's summary is broadcast up to this number of buckets.
MOST_BROADCAST = 100_000


@dataclass(frozen=True)
class Running:
    """One running aggregate.

    ``local(frame)`` is the window aggregate inside a bucket, ``bucket()`` the
    per-bucket summary, ``prefix(col, frame)`` the aggregate of earlier
    buckets' summaries and ``combine(prefix, local)`` merges the two. The
    aggregate must be associative for the split to be exact.
    """

    name: str
    local: Callable[[Window], Column]
    bucket: Callable[[], Column]
    prefix: Callable[[Column, Window], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool = True


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def running_sum(value: Column | str, name: str, seed: Column | int | float | None = None) -> Running:
    """Sum of ``value`` over the key's rows up to and including this one.

    With ``seed`` the sum starts from that value once per key (a fold).
    """
    v = _col(value)

    def combine(p: Column, l: Column) -> Column:
        total = F.coalesce(p + l, p, l)  # null until the first value, wherever buckets are cut
        return total if seed is None else total + (seed if isinstance(seed, Column) else F.lit(seed))

    return Running(name, lambda w: F.sum(v).over(w), lambda: F.sum(v),
                   lambda s, w: F.sum(s).over(w), combine)


def running_count(name: str, seed: int | None = None, of: str | None = None) -> Running:
    """Number of the key's rows up to and including this one; with ``of``, of those with a value there."""
    value = F.lit(1) if of is None else F.col(of)

    def combine(p: Column, l: Column) -> Column:
        total = F.coalesce(p, F.lit(0)) + l
        return total if seed is None else total + F.lit(seed)

    return Running(name, lambda w: F.count(value).over(w), lambda: F.count(value),
                   lambda s, w: F.sum(s).over(w), combine)


def running_max(value: Column | str, name: str, inclusive: bool = True) -> Running:
    """Largest ``value`` so far; with ``inclusive=False`` over earlier rows only.

    ``value`` may be a struct, which orders field by field: that is how a
    whole record with the largest measure (and a tie-break) is carried.
    """
    v = _col(value)
    return Running(name, lambda w: F.max(v).over(w), lambda: F.max(v),
                   lambda s, w: F.max(s).over(w), lambda p, l: F.greatest(p, l), inclusive)


def running_min(value: Column | str, name: str, inclusive: bool = True) -> Running:
    """Smallest ``value`` so far (a struct carries a whole record)."""
    v = _col(value)
    return Running(name, lambda w: F.min(v).over(w), lambda: F.min(v),
                   lambda s, w: F.min(s).over(w), lambda p, l: F.least(p, l), inclusive)


def running_first(value: Column | str, name: str, order: list[str]) -> Running:
    """``value`` of the key's first row in order, null if it is null there."""
    v = F.struct(_col(value).alias("value"))  # tells a null value from no earlier row
    return Running(name, lambda w: F.first(v).over(w),
                   lambda: F.min_by(v, F.struct(*[F.col(c) for c in order])),
                   lambda s, w: F.first(s, ignorenulls=True).over(w),
                   lambda p, l: F.coalesce(p, l)["value"])


@dataclass(frozen=True)
class BucketSpec:
    """Contiguous, ordered ranges of an integral column: each bound begins a new bucket."""

    bounds: tuple[int, ...] = ()

    @property
    def count(self) -> int:
        return len(self.bounds) + 1


def bucket_of(column: str, spec: int | BucketSpec) -> Column:
    """Bucket of integral ``column``: the number of bounds at or below it, by binary search.

    An ``int`` spec is a plain width: ``floor(column / width)``.
    """
    c = f"`{column}`"
    if not isinstance(spec, BucketSpec):
        w = int(spec)
        return F.expr(f"({c} - pmod({c}, {w})) div {w}")
    n = len(spec.bounds)
    if not n:
        return F.lit(0)
    bounds = f"cast(split('{','.join(map(str, spec.bounds))}', ',') as array<bigint>)"
    steps = ", ".join(str(1 << i) for i in range(n.bit_length() - 1, -1, -1))
    return F.expr(f"aggregate(array({steps}), 0, (found, step) -> "
                  f"if(found + step <= {n} and element_at({bounds}, found + step) <= {c}, found + step, found))")


def choose_buckets(df: DataFrame, column: str, target_rows: int = 1_000_000, min_buckets: int | None = None,
                   sampled_fraction: float = 1.0) -> BucketSpec:
    """Buckets over integral ``column`` that hold at most ``target_rows`` rows each.

    Rows are counted per range of values by an ordinary grouped aggregate.
    Ranges with too many rows are split and counted again until none is left,
    so neither outliers nor a burst of close values fills a bucket; only equal
    values stay together. Neighbouring ranges are then joined up to the target.
    There are at least about ``min_buckets`` buckets (default: the session's
    parallelism). When ``df`` is a sample, ``sampled_fraction`` is its share.
    """
    n, low, high = df.agg(F.count(column), F.min(column), F.max(column)).first()
    if not n:
        return BucketSpec()
    if min_buckets is None:
        min_buckets = df.sparkSession.sparkContext.defaultParallelism
    target = max(1, min(int(target_rows * sampled_fraction), math.ceil(n / max(1, min_buckets))))

    def split(start: int, end: int, rows: int) -> list[int]:
        step = max(1, (end - start) // max(64, 4 * rows // target))
        return list(range(start, end, step))

    starts = split(low, high + 1, n)
    while True:
        spec = BucketSpec(tuple(starts[1:]))
        counted = {row[0]: row[1] for row in df.where(F.col(column).isNotNull())
                   .groupBy(bucket_of(column, spec).alias("range")).count().collect()}
        ranges = [(start, end, counted.get(i, 0)) for i, (start, end) in enumerate(zip(starts, [*starts[1:], high + 1]))]
        if all(rows <= target or end - start == 1 for start, end, rows in ranges):
            break
        starts = [own for start, end, rows in ranges
                  for own in (split(start, end, rows) if rows > target else [start])]
    bounds, held = [], 0
    for start, _, rows in ranges:
        if held and held + rows > target:
            bounds.append(start)
            held = 0
        held += rows
    return BucketSpec(tuple(bounds))


def deal_by_bucket(df: DataFrame, column: str, spec: BucketSpec) -> DataFrame:
    """Move the rows of each bucket of ``column`` to a task of their own, and note the bucket in ``BUCKET``.

    Rows made of these later, as the words of a line, can be scanned where they
    are (``dealt`` of :func:`keyed_scan`): a line is smaller to move than its words.
    """
    return df.withColumn(BUCKET, bucket_of(column, spec)).repartitionById(spec.count, F.col(BUCKET))


def keyed_scan(df: DataFrame, keys: list[str], order: list[str], aggs: list[Running],
               width: int | BucketSpec, dedup: bool = True, null_keys: bool = False, dealt: bool = False) -> DataFrame:
    """Add one column per running aggregate, computed in ``order`` within ``keys``.

    ``order`` must be unique within a key once exact copies are dropped; its
    first column must be integral (it defines the buckets of ``width``). Rows
    without it are left out, as are those with a null key unless ``null_keys``
    is set, which makes null a key of its own at the cost of slower sorting.
    With no keys the scan runs over the whole input. ``dealt`` rows come from
    :func:`deal_by_bucket` with the same buckets, and are not moved again.
    """
    if null_keys and keys:
        wrapped = df.withColumn("_scan_key", F.struct(*keys))
        return keyed_scan(wrapped, ["_scan_key"], order, aggs, width, dedup, dealt=dealt).drop("_scan_key")
    base_cols = [c for c in df.columns if c != BUCKET]
    part = [*keys, BUCKET]
    not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*keys, order[0]]])
    data = df.filter(not_null)
    if not dealt:
        data = data.withColumn(BUCKET, bucket_of(order[0], width))
    w = Window.partitionBy(*part).orderBy(*order)
    if dedup:
        same = reduce(lambda a, b: a & b, [F.lag(c).over(w).eqNullSafe(F.col(c)) for c in order])
        data = data.withColumn("_scan_copy", same).filter(~F.col("_scan_copy")).drop("_scan_copy")
    if not aggs:
        return data.drop(BUCKET)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    local = data.select(*base_cols, BUCKET,
                        *[a.local(upto if a.inclusive else before).alias(f"_l_{a.name}") for a in aggs])
    summary = data.groupBy(*part).agg(*[a.bucket().alias(f"_s_{a.name}") for a in aggs])
    ws = Window.partitionBy(*keys).orderBy(BUCKET) if keys else Window.orderBy(BUCKET)
    earlier = ws.rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(*part, *[a.prefix(F.col(f"_s_{a.name}"), earlier).alias(f"_p_{a.name}")
                                     for a in aggs])
    if not keys and isinstance(width, BucketSpec) and width.count <= MOST_BROADCAST:
        # One row per bucket.
        prefix = F.broadcast(prefix)
    elif dealt:
        prefix = prefix.repartitionById(width.count, F.col(BUCKET))
    joined = local.join(prefix, on=part, how="left")
    return joined.select(*base_cols, *[a.combine(F.col(f"_p_{a.name}"), F.col(f"_l_{a.name}")).alias(a.name)
                                       for a in aggs])
