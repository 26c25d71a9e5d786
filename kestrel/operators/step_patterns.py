"""How far the rows of a session get through a sequence of steps.

The steps must come one after the other, each strictly later than the one before;
other rows may lie between. A session may be cut into pieces at any point of
time: a piece is summed up by where it leads from each step already reached, and
these summaries are applied one after the other, as those of an automaton are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F


def step_columns(steps: list[Column], time: str) -> Callable[[DataFrame, WindowSpec], DataFrame]:
    """Adds, for each step already reached, the step that a piece leads to: columns ``_from_0``, ``_from_1``, ...

    ``time`` orders rows. Taking each step as early as possible leaves most room for the next.
    """
    def add(rows: DataFrame, piece: WindowSpec) -> DataFrame:
        for reached in range(len(steps)):
            times = []
            for i, step in enumerate(steps[reached:], reached):
                later = step if not times else step & (F.col(time) > F.col(times[-1]))
                times.append(f"_step_{reached}_{i}")
                rows = rows.withColumn(times[-1], F.min(F.when(later, F.col(time))).over(piece))
            found = sum((F.col(t).isNotNull().cast("int") for t in times), F.lit(reached))
            rows = rows.withColumn(f"_from_{reached}", found).drop(*times)
        return rows

    return add


def steps_reached(steps: int, time: str) -> tuple[Callable[[str], Column], Column]:
    """The measure for :func:`kestrel.operators.sessions.session_aggregate`: the last step reached, 0 if none."""
    leads = F.struct(F.min(time).alias("at"), F.array(*[F.max(f"_from_{i}") for i in range(steps)], F.lit(steps)).alias("to"))

    def follow(name: str) -> Column:
        return F.aggregate(F.sort_array(F.collect_list(name)), F.lit(0), lambda at, piece: F.get(piece["to"], at))

    return follow, leads
