"""Typed rows and quarantined rejects of a parsed feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.dedup import one_per_delivery
from kestrel.session import job_folder


@dataclass(frozen=True)
class Parsed:
    """``rows``: one typed row per distinct valid delivery. ``rejects``: one
    row per distinct invalid delivery with its id, raw line and reason.
    ``typed``: the valid rows before copies are dropped, for jobs whose own
    shuffle drops them anyway (such as the bucketed scan). ``verdicts``: one
    row per distinct delivery with its id and reason (null when valid), from
    a single pass over the input."""

    rows: DataFrame
    rejects: DataFrame
    typed: DataFrame
    verdicts: DataFrame | None = None

    def write(self, rows_path: str, rejects_path: str, mode: str = "errorifexists") -> None:
        """Land typed rows and rejects as Parquet tables."""
        self.rows.write.mode(mode).parquet(rows_path)
        self.rejects.write.mode(mode).parquet(rejects_path)

    def land(self, spark: SparkSession, job: str) -> DataFrame:
        """Land both tables in a new shared folder of ``job``; returns the typed rows as landed."""
        folder = job_folder(spark, job)
        self.write(f"{folder}/rows", f"{folder}/rejects")
        return spark.read.parquet(f"{folder}/rows")


def split_valid(raw: DataFrame, valid: Column, reason: Column, typed: list[Column],
                ids: str = "line_id", raw_cols: tuple[str, ...] = ("line_id", "line")) -> Parsed:
    """Split ``raw`` into typed rows where ``valid`` holds and rejects elsewhere.

    ``reason`` names the first failed check; it is only evaluated for rejects.
    """
    ok = F.coalesce(valid, F.lit(False))
    typed_rows = raw.filter(ok).select(*typed)
    rejects = one_per_delivery(raw.filter(~ok).select(*raw_cols, reason.alias("reason")), ids)
    verdicts = one_per_delivery(raw.select(ids, F.when(ok, F.lit(None)).otherwise(reason).alias("reason")), ids)
    return Parsed(one_per_delivery(typed_rows, ids), rejects, typed_rows, verdicts)


def first_failure(*checks: tuple[Column, str]) -> Column:
    """The message of the first failing check (a false or null condition)."""
    expr = None
    for ok, message in checks:
        cond = ~F.coalesce(ok, F.lit(False))
        expr = F.when(cond, F.lit(message)) if expr is None else expr.when(cond, F.lit(message))
    return expr
