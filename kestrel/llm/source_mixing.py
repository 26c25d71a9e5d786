"""Mixing sources by temperature.

Each source's share of all tokens is raised to a common exponent and the
results are normalised. An exponent of 1 keeps the shares; a smaller one lifts
small sources. Bisection finds the smallest exponent at which no source repeats
more often than allowed and the entropy is no higher than wanted. The weights
are then drawn as passes over each source. Every pass has an order of its own,
given by hashed ids and cut into blocks; the last pass reads blocks until the
source's budget is used up.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.functions.names import free_name

#: Up to this number of sources, their totals are read once and the plan is broadcast; beyond it, Spark adds up and shuffles.
MOST_BROADCAST = 10_000
#: Blocks in which a pass reads a source.
BLOCKS = 1024


def least_exponent(holds: Callable[[float], bool], steps: int = 20) -> float:
    """The smallest exponent in [0, 1] from which on ``holds`` is true; 1 if there is none below."""
    low, high = 0.0, 1.0
    if holds(low):
        return low
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def source_weights(totals: DataFrame, max_passes: float = 2.0, entropy: float | None = None,
                   budget: float | None = None) -> DataFrame:
    """Target weight and number of passes for each source of ``totals`` (source, tokens).

    Sources are made as equal as ``max_passes`` and ``entropy`` (in nats, if
    given) allow. ``budget`` is the number of tokens to draw; by default it is
    the least at which every source is read in full, so that no text is lost.
    Sources without tokens have weight 0 and are read once. The driver holds the
    totals of at most ``MOST_BROADCAST`` sources; of more, only a few sums reach it.
    """
    totals = totals.select("source", "tokens", F.when(F.col("tokens") > 0, F.log("tokens")).alias("size"))
    first = totals.where(F.col("size").isNotNull()).select("size").limit(MOST_BROADCAST + 1).collect()
    held = np.array([row.size for row in first]) if len(first) <= MOST_BROADCAST else None

    def sums(exponent: float) -> tuple[float, float, float]:
        """Log of the powers' sum, entropy, and log of passes at size 1, all at this exponent."""
        if held is None:
            power = F.exp(exponent * F.col("size"))
            mass, spread, least = totals.agg(F.sum(power), F.sum(power * exponent * F.col("size")),
                                             F.min((exponent - 1) * F.col("size"))).first()
        else:
            power = np.exp(exponent * held)
            mass, spread, least = float(power.sum()), float((power * exponent * held).sum()), float(((exponent - 1) * held).min(initial=0))
        if not mass:
            return 0.0, 0.0, 0.0
        return math.log(mass), math.log(mass) - spread / mass, math.log(budget / mass) if budget else -least

    smallest = totals.agg(F.min("size")).first()[0] or 0.0

    def holds(exponent: float) -> bool:
        _, spread, scale = sums(exponent)
        return (exponent - 1) * smallest + scale <= math.log(max_passes) and (entropy is None or spread <= entropy)

    exponent = least_exponent(holds)
    mass, _, scale = sums(exponent)
    return totals.select(
        "source", "tokens",
        F.coalesce(F.exp(exponent * F.col("size") - mass), F.lit(0.0)).alias("weight"),
        F.coalesce(F.round(F.exp((exponent - 1) * F.col("size") + scale), 9), F.lit(1.0)).alias("passes"))


def _position(id_column: str, number: Column) -> Column:
    """Where pass ``number`` reads a row, from 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_column), number.cast("int")), 11) / F.lit(float(1 << 53))


def _with_plan(df: DataFrame, plan: DataFrame, few: bool, output: str = "plan") -> DataFrame:
    """``df`` with the plan of each row's source, null included, as the struct ``output``."""
    planned = free_name("planned_source", df)
    plan = plan.select(F.col("source").alias(planned), F.struct(*[c for c in plan.columns if c != "source"]).alias(output))
    return df.join(F.broadcast(plan) if few else plan, F.col("source").eqNullSafe(F.col(planned))).drop(planned)


def mix_sources(df: DataFrame, sizes: DataFrame, id_column: str = "doc_id", max_passes: float = 2.0,
                entropy: float | None = None, budget: float | None = None) -> DataFrame:
    """The rows of ``df`` as often as the mixture reads them, with ``pass`` (from 1) and ``position``.

    ``sizes`` has the id, source and tokens of each row. Sorted by pass and
    position, the result reads each source in a new order each time. The last,
    partial pass of a source ends within the block where its budget runs out.
    Columns of ``df`` named pass or position are replaced; all others stay.
    Null sources form one source; rows with a null id are read at one position.
    """
    sizes = sizes.select(id_column, "source", "tokens")
    totals = sizes.groupBy("source").agg(F.sum("tokens").alias("tokens")).checkpoint()
    few = totals.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST
    weights = (source_weights(totals, max_passes, entropy, budget)
               .withColumn("whole", F.floor("passes").cast("int"))
               .withColumn("rest", (F.col("passes") - F.col("whole")) * F.col("tokens")))
    blocks = (_with_plan(sizes, weights.select("source", "whole"), few)
              .groupBy("source", F.floor(_position(id_column, F.col("plan.whole") + 1) * BLOCKS).alias("block"))
              .agg(F.sum("tokens").alias("own")))
    order = Window.partitionBy("source").orderBy("block")
    before = F.sum("own").over(order) - F.col("own")
    ends = (_with_plan(blocks, weights.select("source", "rest"), few)
            .select("source", "block", "own", "plan.rest").withColumn("before", before).where("before < rest and own > 0")
            .withColumn("end", (F.col("block") + F.least(F.lit(1.0), (F.col("rest") - F.col("before")) / F.col("own"))) / BLOCKS)
            .groupBy("source").agg(F.max("end").alias("end")))
    ends = ends.withColumnRenamed("source", "other")
    plan = (weights.select("source", "whole").join(ends, F.col("source").eqNullSafe(F.col("other")), "left")
            .select("source", "whole", F.coalesce("end", F.lit(0.0)).alias("end"))).checkpoint()
    name = free_name("plan", df)
    planned = _with_plan(df, plan, few, name)
    whole, end = F.col(f"{name}.whole"), F.col(f"{name}.end")
    times = whole + F.when(_position(id_column, whole + 1) < end, 1).otherwise(0)
    return (planned.withColumn("pass", F.explode(F.when(times > 0, F.sequence(F.lit(1), times))))
            .withColumn("position", _position(id_column, F.col("pass"))).drop(name))
