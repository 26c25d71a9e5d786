"""Event- and processing-time windows, and the per-record watermark rule.

Windows are half-open ``[start, start + size)`` aligned to the epoch, with
starts every ``slide``. A record-by-record watermark is the highest event
time among earlier records minus a delay; a record is dropped from a window
whose last instant (end - 1 ms) is at or behind that watermark. In batch the
watermark is a prefix maximum over arrival order, computed with the
bucketed scan (no single-partition window over raw rows). Streaming jobs
use ``withWatermark``, which advances between micro-batches instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.scan import keyed_scan, running_max


def window_starts_ms(ms: Column, size_ms: int, slide_ms: int | None = None) -> Column:
    """Array of the start (epoch ms) of every window holding ``ms``."""
    slide = slide_ms or size_ms
    last = ms - F.pmod(ms, F.lit(slide))
    k = size_ms // slide
    if size_ms % slide:
        raise ValueError("window size must be a multiple of the slide")
    return F.array(*[last - F.lit(i * slide) for i in range(k - 1, -1, -1)])


def with_watermark_ms(df: DataFrame, order: str, event_ms: str, delay_ms: int, width,
                      name: str = "watermark_ms", dedup: bool = True) -> DataFrame:
    """Add ``name``: max ``event_ms`` of rows earlier in ``order``, minus ``delay_ms``.

    Null for the first row. ``order`` must be unique (copies are dropped).
    """
    out = keyed_scan(df, [], [order], [running_max(event_ms, "_wm_max", inclusive=False)], width, dedup=dedup)
    return out.withColumn(name, F.col("_wm_max") - F.lit(delay_ms)).drop("_wm_max")


def window_pairs(df: DataFrame, event_ms: str, size_ms: int, slide_ms: int | None = None,
                 watermark_ms: str | None = "watermark_ms") -> DataFrame:
    """One row per (row, window holding it): ``window_start_ms``, ``window_end_ms``
    and, when a watermark column is given, ``is_late``."""
    out = df.withColumn("window_start_ms",
                        F.explode(window_starts_ms(F.col(event_ms), size_ms, slide_ms)))
    out = out.withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
    if watermark_ms:
        out = out.withColumn("is_late", F.coalesce(
            F.col("window_end_ms") - F.lit(1) <= F.col(watermark_ms), F.lit(False)))
    return out


def ms_to_ts(ms: Column | str) -> Column:
    return F.timestamp_millis(F.col(ms) if isinstance(ms, str) else ms)


def windowed_counts(pairs: DataFrame, keys: list[str], measures: dict[str, Column],
                    kept_only: bool = True) -> DataFrame:
    """Aggregate (row, window) pairs per keys and window; late pairs left out."""
    if kept_only and "is_late" in pairs.columns:
        pairs = pairs.filter(~F.col("is_late"))
    g = pairs.groupBy(*keys, "window_start_ms", "window_end_ms").agg(
        *[m.alias(n) for n, m in measures.items()])
    return g.select(*keys, ms_to_ts("window_start_ms").alias("window_start"),
                    ms_to_ts("window_end_ms").alias("window_end"), *measures.keys())


def time_window_aggregate(df: DataFrame, keys: list[str], ts: str, size: str, slide: str | None,
                          measures: dict[str, Column]) -> DataFrame:
    """``groupBy(keys, window(ts, size, slide))`` with flat window columns."""
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    g = df.groupBy(*keys, win.alias("w")).agg(*[m.alias(n) for n, m in measures.items()])
    return g.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *measures.keys())
